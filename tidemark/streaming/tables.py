"""Tables that a stream keeps up to date, whatever its micro-batches and restarts.

Each micro-batch writes to folders of its own number or replaces whole partitions, so
one that is processed again after a failure leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import MICROS_PER_SECOND, floor_to_step, whole_steps
from tidemark.operators import windows
from tidemark.streaming.sinks import read_batches, write_batch

HOUR_US = 3600 * MICROS_PER_SECOND
ENDS_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("last_line", T.LongType())])


def number_lines(text: DataFrame, output: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Write the lines of a growing text log as a line table whose ``seq`` counts them from 1.

    ``text`` comes from ``log_files``. The files of a log continue each other in the order
    of their modification. Empty lines count. Numbers go on after a restart, since each
    micro-batch stores where it ended.
    """
    ends: dict[int, int] = {}
    ends_folder = f"{output.rstrip('/')}-ends"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id - 1 not in ends:
            before = read_batches(spark, ends_folder, ENDS_SCHEMA).where(F.col("batch_id") < batch_id)
            ends[batch_id - 1] = before.agg(F.max("last_line")).first()[0] or 0
        block = ("changed_at", "file", "block")
        # rows of one block of a file follow each other in one task
        placed = batch.withColumn("_n", F.monotonically_increasing_id())
        sizes = placed.groupBy(*block).agg(F.count(F.lit(1)).alias("n"), F.min("_n").alias("first")).orderBy(*block).collect()
        starts, total = [], ends[batch_id - 1]
        for row in sizes:
            starts.append((row.file, row.block, total + 1 - row["first"]))
            total += row.n
        shift = spark.createDataFrame(starts, "file string, block bigint, shift bigint")
        numbered = placed.join(F.broadcast(shift), ["file", "block"])  # a row per block of the new files
        numbered = numbered.select((F.col("_n") + F.col("shift")).alias("seq"), F.col("changed_at").alias("arrived_at"), "line")
        write_batch(numbered, output, batch_id)
        write_batch(spark.createDataFrame([(batch_id, total)], ENDS_SCHEMA), ends_folder, batch_id)
        ends.clear()
        ends[batch_id] = total

    writer = text.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start()


def keep_top_table(
    events: DataFrame, key: str, n: int, size_seconds: int, slide_seconds: int,
    table: str, counts: str, checkpoint: str, trigger: dict,
) -> StreamingQuery:
    """Keep the ``n`` most frequent keys of every sliding window in the folder ``table``.

    No event is dropped, however late: each micro-batch adds its counts per slide to
    ``counts`` and then ranks the windows of the hours that it touched anew. ``table`` is
    partitioned by the ``hour`` of the window's end, whose rows are replaced as a whole.
    """
    reach = -(-size_seconds // 3600)  # hours that a window may begin before the one it ends in

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        slide = floor_to_step(F.col("ts"), slide_seconds).alias("ts")
        own = batch.groupBy(key, slide).agg(F.count(F.lit(1)).alias("n")).withColumn("hour", whole_steps(F.unix_micros("ts"), HOUR_US))
        folder = f"{counts.rstrip('/')}/batch={batch_id}"
        own.write.mode("overwrite").partitionBy("hour").parquet(folder)
        schema = T.StructType([*own.schema.fields, T.StructField("batch", T.LongType())])
        stored = spark.read.schema(schema).option("basePath", counts).parquet(counts)
        new = {r.hour for r in stored.where(F.col("batch") == batch_id).select("hour").distinct().collect()}
        if not new:
            return
        due = sorted({h + i for h in new for i in range(reach + 1)})
        needed = sorted({h - i for h in due for i in range(reach + 1)})
        parts = stored.where(F.col("hour").isin(needed))
        top = windows.sliding_top_n(parts, key, size_seconds, slide_seconds, n, F.sum("n"))
        top = top.withColumn("hour", whole_steps(F.unix_micros("window_end"), HOUR_US)).where(F.col("hour").isin(due))
        writer = top.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("hour").parquet(table)

    writer = events.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start()
