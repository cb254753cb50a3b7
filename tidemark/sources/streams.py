"""Streaming line sources.

* :func:`line_files` watches a folder of Parquet line tables (the layout of
  the batch tables) and is the source used for replays and backfills.
* :func:`text_files` watches a folder of text files, one line per record.
* :func:`log_files` does so with each line's file, from which
  :func:`tidemark.streaming.tables.number_lines` numbers the lines.
* :func:`socket_lines` reads a TCP text socket, as a console demo would.
* Message topics are read with :func:`tidemark.sources.topics.subscribe`.

File and socket sources carry no arrival order of their own; Parquet line
tables bring ``seq`` with them, text and sockets leave it null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import LINE_SCHEMA


def line_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def text_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).select(
        F.lit(None).cast("bigint").alias("seq"),
        F.current_timestamp().alias("arrived_at"),
        F.col("value").alias("line"),
    )


def log_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of a log that grows by new files; only line feeds end a line."""
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    place = {"changed_at": "file_modification_time", "file": "file_path", "block": "file_block_start"}
    return reader.text(folder).select(
        F.col("value").alias("line"), *[F.col(f"_metadata.{field}").alias(name) for name, field in place.items()]
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(
        F.lit(None).cast("bigint").alias("seq"),
        F.current_timestamp().alias("arrived_at"),
        F.col("value").alias("line"),
    )
