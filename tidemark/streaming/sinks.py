"""Idempotent micro-batch output folders.

``foreachBatch`` may run a batch again after a failure or restart. Each batch
therefore overwrites its own ``batch=<id>`` subfolder, so a replay replaces
its earlier attempt instead of adding to it, and readers see every row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LATE_SCHEMA = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("batch_id", "latest_us", "rows", "late_rows")]
)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch=<batch_id>``."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch` under ``folder``, without the
    batch column; an empty frame of ``schema`` when nothing was written."""
    if not _exists(spark, folder):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(folder)
    return df.select(*[f.name for f in schema.fields])


def console(df: DataFrame, label: str, output_mode: str = "append", trigger: dict | None = None):
    """Print a stream's rows to the console under ``label`` (for watching a
    job by eye; use folder sinks for results)."""
    writer = df.writeStream.format("console").queryName(label).outputMode(output_mode)
    writer = writer.option("truncate", "false")
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def write_late_counts(
    events: DataFrame, output: str, checkpoint: str, slide_seconds: int, delay_seconds: int, trigger: dict | None = None
):
    """Count, per micro-batch, the rows that come too late for a window.

    A streaming window drops a row once its pane, one slide long, has ended at or
    before the watermark: the greatest ``ts`` of the batches before the last one, less
    the delay, as Spark judges late rows by the watermark of the batch before.
    Every input row counts, also several of one key. Each batch writes ``latest_us``,
    ``rows`` and ``late_rows`` to a folder of its own, from which a restarted query
    takes up its watermark.
    """
    seen: dict[int, int | None] = {}  # greatest ts of all batches up to each of the last two
    slide_us, delay_us = slide_seconds * 1_000_000, delay_seconds * 1_000_000

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        for end in (batch_id - 2, batch_id - 1):
            if end not in seen:
                before = read_batches(batch.sparkSession, output, LATE_SCHEMA).where(F.col("batch_id") <= end)
                seen[end] = before.agg(F.max("latest_us")).first()[0]
        us = F.unix_micros("ts")
        late = F.lit(False)
        if seen[batch_id - 2] is not None:
            late = us - F.pmod(us, F.lit(slide_us)) + slide_us <= seen[batch_id - 2] - delay_us
        found = batch.agg(F.max(us), F.count(F.lit(1)), F.count_if(late)).first()
        rows = [(batch_id, *found)]
        write_batch(batch.sparkSession.createDataFrame(rows, LATE_SCHEMA), output, batch_id)
        seen.pop(batch_id - 2)
        seen[batch_id] = max((x for x in (seen[batch_id - 1], found[0]) if x is not None), default=None)

    writer = events.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
