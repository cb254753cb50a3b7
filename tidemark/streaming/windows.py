"""Window counts and top-N on a stream, written once per closed window.

Each micro-batch counts its events per key and pane (one slide long) and adds them to
the panes that windows still open can need. The watermark is the greatest event time
so far less the delay; the windows that it has passed since the micro-batch before are
counted, or ranked, from those panes by the batch operators. The state so grows with
the panes of one window length, not with the windows that each event falls in.

Every valid row advances the watermark, whether it counts or not. Rows that come after
some of their windows have closed count in the others. The open panes and the latest time
are kept in a folder for each micro-batch, so that one that is processed again after a
failure or restart starts from the same state. A micro-batch reads only the folder before its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import MICROS_PER_SECOND, whole_steps
from tidemark.operators import ranking, windows
from tidemark.streaming.sinks import read_batches, write_batch


def _on_close(
    events: DataFrame,
    key: str,
    size_seconds: int,
    slide_seconds: int,
    delay_seconds: int,
    counted: Column | None,
    finish: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    trigger: dict | None,
) -> StreamingQuery:
    """Write what ``finish`` makes of the count spans of the windows that each micro-batch closes."""
    panes, slide_us = size_seconds // slide_seconds, slide_seconds * MICROS_PER_SECOND
    weight = F.count(F.lit(1)) if counted is None else F.count_if(counted)
    state = f"{checkpoint.rstrip('/')}-open-panes"
    schema = T.StructType([
        events.schema[key], *[T.StructField(name, T.LongType()) for name in ("_pane", "_n", "_latest")]
    ])

    def closed_until(latest: int | None) -> int | None:
        """The number of the last window that the watermark has passed, by its end."""
        return None if latest is None else (latest - delay_seconds * MICROS_PER_SECOND) // slide_us

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        us = F.unix_micros("ts")
        own = batch.groupBy(key, whole_steps(us, slide_us).alias("_pane")).agg(weight.alias("_n"), F.max(us).alias("_latest"))
        before = read_batches(spark, f"{state}/batch={batch_id - 1}", schema)
        closed = closed_until(before.agg(F.max("_latest")).first()[0])
        if closed is not None:
            before = before.where(F.col("_pane") + panes > closed)
        write_batch(own.unionByName(before), state, batch_id)
        known = read_batches(spark, f"{state}/batch={batch_id}", schema)
        now = closed_until(known.agg(F.max("_latest")).first()[0])
        low, high = F.col("_pane") + 1, F.least(F.col("_pane") + panes, F.lit(now))
        if closed is not None:
            low = F.greatest(low, F.lit(closed + 1))
        spans = known.where("_n > 0").select(key, low.alias("_low"), high.alias("_high"), "_n").where("_low <= _high")
        write_batch(finish(spans), output, batch_id)

    writer = events.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def write_counts(
    events: DataFrame,
    key: str,
    size_seconds: int,
    slide_seconds: int,
    delay_seconds: int,
    output: str,
    checkpoint: str,
    counted: Column | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append ``key``, ``window_end`` and ``cnt`` of each window to ``output`` when it closes.

    ``counted`` is an optional condition on the rows to count; rows that do
    not meet it still advance the watermark.
    """

    def finish(spans: DataFrame) -> DataFrame:
        return windows.counts_of_spans(spans, [key], size_seconds, slide_seconds)

    return _on_close(events, key, size_seconds, slide_seconds, delay_seconds, counted, finish, output, checkpoint, trigger)


def rank_on_close(
    events: DataFrame,
    key: str,
    size_seconds: int,
    slide_seconds: int,
    delay_seconds: int,
    n: int,
    output: str,
    checkpoint: str,
    counted: Column | None = None,
    report_layout: dict | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Rank every window once, when it closes, and append the top ``n``.

    With ``report_layout`` the output is one text leaderboard per window
    instead of the ranked rows.
    """

    def finish(spans: DataFrame) -> DataFrame:
        top = windows.top_n_of_spans(spans, key, size_seconds, slide_seconds, n)
        return top if report_layout is None else ranking.leaderboard(top, key, report_layout)

    return _on_close(events, key, size_seconds, slide_seconds, delay_seconds, counted, finish, output, checkpoint, trigger)
