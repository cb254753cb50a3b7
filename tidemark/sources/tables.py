"""Reading the raw line tables.

A line table is Parquet with ``seq bigint``, ``arrived_at timestamp`` and
``line string``. Readers only name the columns a job needs, so the scan reads
no more than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_TABLES = ("behavior_lines", "access_lines", "login_lines", "order_lines")

LINE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The line table ``name`` in ``folder``, with its fixed schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(folder, name))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file or folder as lines, one record per ``\\n``-ended line.

    Only ``\\n`` ends a line, so a carriage return stays inside its line as
    the raw text has it. ``seq`` is null: a text file has no arrival order.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
        F.col("value").alias("line"),
    )
