"""Message-topic records for line streams.

Records follow Spark's Kafka layout: binary ``key`` and ``value`` plus the
``topic``. Lines are published unkeyed, as UTF-8 bytes, exactly as stored;
consumers decode the value back into a line and take the record offset as
the arrival order.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def line_records(lines: DataFrame, topic: str, key: str | None = None) -> DataFrame:
    """One record per non-null line: ``seq``, ``topic``, ``key``, ``value``.

    ``key`` names an optional column to key records by (to keep one user's
    lines in one partition); by default records have a null key.
    """
    key_col = F.encode(F.col(key).cast("string"), "UTF-8") if key else F.lit(None).cast("binary")
    return lines.where(F.col("line").isNotNull()).select(
        "seq",
        F.lit(topic).alias("topic"),
        key_col.alias("key"),
        F.encode(F.col("line"), "UTF-8").alias("value"),
    )


# Where a record lies in its topic, in the order in which the topic received the records.
PLACE = ("stored_at", "topic_partition", "topic_offset")


def fetched_once(records: DataFrame) -> DataFrame:
    """Fetched topic records as lines with their ``PLACE``, without repeats.

    A consumer that restarts fetches its last records again. Of rows with the same
    partition and offset the one with the smallest ``fetch_seq`` stays, as ``seq``.
    """
    first = F.min(F.struct("fetch_seq", "stored_at", "line")).alias("_first")
    return records.groupBy("topic_partition", "topic_offset").agg(first).select(
        F.col("_first.fetch_seq").alias("seq"), "_first.stored_at", "topic_partition", "topic_offset", "_first.line"
    )


RECORD_ID = "record_id"


def with_record_id(records: DataFrame, id_column: str) -> DataFrame:
    """Add ``headers`` that carry ``id_column``, so that a record sent again can be told from a new one."""
    value = F.encode(F.col(id_column).cast("string"), "UTF-8")
    return records.withColumn("headers", F.array(F.struct(F.lit(RECORD_ID).alias("key"), value.alias("value"))))


def received_once(records: DataFrame, id_column: str, delay: str | None = None) -> DataFrame:
    """Topic records with the id from their headers as ``id_column``, each id once.

    Ids are whole numbers. A stream needs ``delay``, how much later than the first
    (by ``timestamp``) a repeated record may come; ids are forgotten after that.
    """
    found = F.filter("headers", lambda h: h["key"] == RECORD_ID)
    named = records.withColumn(id_column, F.decode(F.get(found, 0)["value"], "UTF-8").cast("bigint")).drop("headers")
    if not records.isStreaming:
        return named.dropDuplicates([id_column])
    return named.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark([id_column])


def publish(records: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Write records to Kafka (needs the Spark Kafka connector on the classpath)."""
    columns = [c for c in ("topic", "key", "value", "headers") if c in records.columns]
    writer = records.select(*columns).write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", bootstrap_servers)
    for name, value in options.items():
        writer = writer.option(name, value)
    writer.save()


def subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    **options: str,
) -> DataFrame:
    """A streaming DataFrame of the topic's records (Kafka connector needed)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for name, value in options.items():
        reader = reader.option(name, value)
    return reader.load()


def partition_streams(
    spark: SparkSession, bootstrap_servers: str, topic: str, partitions: int, starting_offsets: str = "latest", **options: str
) -> list[DataFrame]:
    """One stream per partition of ``topic``, so that each has progress and offsets of its own.

    Rows have the columns of ``PLACE`` and ``line``.
    """
    streams = []
    for number in range(partitions):
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
        reader = reader.option("assign", json.dumps({topic: [number]})).option("startingOffsets", starting_offsets)
        for name, value in options.items():
            reader = reader.option(name, value)
        streams.append(placed_records(reader.load()))
    return streams


def placed_records(records: DataFrame) -> DataFrame:
    """Topic records as lines with their ``PLACE``."""
    return records.select(
        F.col("timestamp").alias("stored_at"), F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"), F.decode("value", "UTF-8").alias("line"),
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Topic records as a line table: ``seq`` from the offset (or a ``seq``
    column), ``arrived_at`` from the record time, ``line`` from the value."""
    cols = records.columns
    seq = F.col("seq") if "seq" in cols else F.col("offset")
    arrived = F.col("timestamp") if "timestamp" in cols else (
        F.col("arrived_at") if "arrived_at" in cols else F.lit(None).cast("timestamp")
    )
    return records.select(
        seq.cast("bigint").alias("seq"),
        arrived.alias("arrived_at"),
        F.decode(F.col("value"), "UTF-8").alias("line"),
    )
