"""Streaming jobs: a line stream in, typed results out, resumable.

Every job takes a streaming line table (``seq``, ``arrived_at``, ``line``;
see :mod:`tidemark.sources.streams`), output folders and a checkpoint folder,
and returns the started query (or queries). Outputs are written per
micro-batch through idempotent folders, so a restart from the checkpoint
neither loses nor repeats rows. ``trigger`` is passed to
``DataStreamWriter.trigger``; the default processes what is available and
stops.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import ingest as ing
from tidemark.operators import orders as batch_orders
from tidemark.operators import ranking
from tidemark.sources.topics import PLACE, decode_records
from tidemark.streaming import detectors, timers, windows
from tidemark.sources.streams import line_files
from tidemark.streaming.ingest import land_lines
from tidemark.streaming.sinks import write_batch
from tidemark.streaming.tables import keep_top_table, number_lines

ITEM_WINDOW = (3600, 300)
URL_WINDOW = (600, 5)
ITEM_DELAY = URL_DELAY = 1
LOGIN_SEQUENCE_DELAY = 0
LOGIN_BURST_DELAY = 3
ORDER_DELAY = 8


def _trigger(trigger: dict | None) -> dict:
    return trigger or {"availableNow": True}


def _append(df: DataFrame, output: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    writer = df.writeStream.outputMode("append").foreachBatch(each_batch)
    return writer.option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start()


# Landing ----------------------------------------------------------------------

def land_behavior(lines, target, quarantine, checkpoint, trigger=None) -> StreamingQuery:
    return land_lines(lines, ing.BEHAVIOR, target, quarantine, checkpoint, trigger)


def land_access_log(lines, target, quarantine, checkpoint, trigger=None) -> StreamingQuery:
    return land_lines(lines, ing.ACCESS, target, quarantine, checkpoint, trigger)


def land_logins(lines, target, quarantine, checkpoint, trigger=None) -> StreamingQuery:
    return land_lines(lines, ing.LOGIN, target, quarantine, checkpoint, trigger)


def land_orders(lines, target, quarantine, checkpoint, trigger=None) -> StreamingQuery:
    return land_lines(lines, ing.ORDER, target, quarantine, checkpoint, trigger)


# Windows ----------------------------------------------------------------------

def _viewed() -> Column:
    return F.col("behavior") == "pv"


def item_window_counts(lines, output, checkpoint, trigger=None) -> StreamingQuery:
    """Page views per item and 1 h window every 5 min, as windows close."""
    events = ing.ingest(lines, ing.BEHAVIOR)
    return windows.write_counts(events, "item_id", *ITEM_WINDOW, ITEM_DELAY, output, checkpoint, _viewed(), trigger)


def url_window_counts(lines, output, checkpoint, trigger=None) -> StreamingQuery:
    """Requests per URL and 10 min window every 5 s, as windows close."""
    events = ing.ingest(lines, ing.ACCESS)
    return windows.write_counts(events, "url", *URL_WINDOW, URL_DELAY, output, checkpoint, trigger=trigger)


def hot_items(lines, output, checkpoint, trigger=None, report=False) -> StreamingQuery:
    """Top 3 items of each window, ranked once when it closes."""
    layout, events = ranking.ITEM_REPORT if report else None, ing.ingest(lines, ing.BEHAVIOR)
    return windows.rank_on_close(events, "item_id", *ITEM_WINDOW, ITEM_DELAY, 3, output, checkpoint, _viewed(), layout, trigger)


def hot_urls(lines, output, checkpoint, trigger=None, report=False) -> StreamingQuery:
    """Top 5 URLs of each window, ranked once when it closes."""
    layout, events = ranking.URL_REPORT if report else None, ing.ingest(lines, ing.ACCESS)
    return windows.rank_on_close(events, "url", *URL_WINDOW, URL_DELAY, 5, output, checkpoint, None, layout, trigger)


def hot_items_from_topic(records, output, checkpoint, trigger=None) -> StreamingQuery:
    """Item leaderboards from topic records whose values are behaviour lines."""
    return hot_items(decode_records(records), output, checkpoint, trigger, report=True)


def live_hot_items(lines, table, counts, checkpoint, trigger=None) -> StreamingQuery:
    """Keep the top 3 items of every window in ``table``, corrected by views that come late."""
    views = ing.ingest(lines, ing.BEHAVIOR).where(F.col("behavior") == "pv")
    return keep_top_table(views, "item_id", 3, *ITEM_WINDOW, table, counts, checkpoint, _trigger(trigger))


def log_rapid_failures(text, numbered, output, checkpoint, trigger=None) -> tuple[StreamingQuery, StreamingQuery]:
    """Rapid-failure warnings from a plain-text log, with the number of the log line as ``line_no``.

    The first query numbers the lines into the folder ``numbered``, the second reads them from
    there. With the default trigger, which stops at the end, the second starts after the first.
    """
    first = number_lines(text, numbered, f"{checkpoint}-numbers", _trigger(trigger))
    if trigger is None:
        first.awaitTermination()
    lines = line_files(text.sparkSession, f"{numbered}/batch=*")
    warnings = detectors.rapid_failures(ing.ingest(lines, ing.LOGIN)).withColumnRenamed("seq", "line_no")
    return first, _append(warnings, output, checkpoint, trigger)


# Detectors --------------------------------------------------------------------

def rapid_failures(lines, output, checkpoint, trigger=None) -> StreamingQuery:
    """Rapid-failure warnings; each user's last failure is kept across batches."""
    warnings = detectors.rapid_failures(ing.ingest(lines, ing.LOGIN))
    return _append(warnings, output, checkpoint, trigger)


def topic_rapid_failures(partitions: list[DataFrame], output, quarantine, checkpoint, trigger=None):
    """Rapid-failure warnings from a topic whose partitions each hold some of a user's logins.

    ``partitions`` has a stream for each partition (see ``partition_streams``). Spark takes the
    smallest of their watermarks, so a warning waits for the partition that lags most, and
    restarts each stream at its own offset. Returns two queries: the warnings, and the
    records with invalid lines, which advance their partition's progress like all others.
    """
    # Spark drops what is at the watermark, while records stored at the same time may still come
    watched = reduce(DataFrame.unionByName, [p.withWatermark("stored_at", "1 millisecond") for p in partitions])
    parsed = ing.parse_lines(watched.withColumn("seq", F.col("topic_offset")), ing.LOGIN, PLACE)
    warnings = detectors.rapid_failures_by_place(ing.valid_events(parsed, ing.LOGIN, PLACE))
    rejected = parsed.where(F.col("reason").isNotNull()).select(*PLACE, "line", "reason")
    rejected = rejected.dropDuplicatesWithinWatermark(["topic_partition", "topic_offset"])
    return (
        _append(warnings, output, checkpoint, trigger),
        _append(rejected, quarantine, f"{checkpoint}-rejected", trigger),
    )


def failure_sequence(lines, output, checkpoint, trigger=None, tap=None, tap_checkpoint=None):
    """Adjacent failures in event time (0 s watermark). With ``tap``, every
    parsed event is also written unchanged to that folder by a second query."""
    events = ing.ingest(lines, ing.LOGIN)
    warnings = detectors.failure_sequence(events, delay_seconds=LOGIN_SEQUENCE_DELAY)
    main = _append(warnings, output, checkpoint, trigger)
    if tap is None:
        return main
    return main, _append(events, tap, tap_checkpoint or f"{checkpoint}-tap", trigger)


def failure_bursts(lines, output, checkpoint, trigger=None) -> StreamingQuery:
    """Failure bursts, each reported once it has closed."""
    events = ing.ingest(lines, ing.LOGIN)
    bursts = detectors.failure_bursts(events, delay_seconds=LOGIN_BURST_DELAY)
    return _append(bursts, output, checkpoint, trigger)


def payment_match(lines, paid_output, timeout_output, checkpoint, trigger=None) -> StreamingQuery:
    """Payment matches routed by status: paid rows and timeouts to two folders."""
    return _routed(detectors.payment_match(ing.ingest(lines, ing.ORDER), delay_seconds=ORDER_DELAY), paid_output, timeout_output, checkpoint, trigger)


def payment_match_by_timers(lines, paid_output, timeout_output, checkpoint, trigger=None) -> StreamingQuery:
    """``payment_match`` with a timer per open creation, for more open orders than memory holds."""
    with timers.timer_store(lines.sparkSession):
        matches = timers.payment_match(ing.ingest(lines, ing.ORDER), delay_seconds=ORDER_DELAY)
        return _routed(matches, paid_output, timeout_output, checkpoint, trigger)


def _routed(matches: DataFrame, paid_output, timeout_output, checkpoint, trigger) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where(F.col("status") == batch_orders.PAID), paid_output, batch_id)
            write_batch(batch.where(F.col("status") == batch_orders.TIMEOUT), timeout_output, batch_id)
        finally:
            batch.unpersist()

    writer = matches.writeStream.outputMode("append").foreachBatch(each_batch)
    return writer.option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start()


def unpaid_orders(lines, output, checkpoint, trigger=None) -> StreamingQuery:
    """Creations not paid within 10 min, once the watermark passes their deadline."""
    return _append(detectors.unpaid_orders(ing.ingest(lines, ing.ORDER), delay_seconds=ORDER_DELAY), output, checkpoint, trigger)


def deadline_status(lines, output, checkpoint, trigger=None, grace_seconds=0) -> StreamingQuery:
    """Each order's verdict once the watermark passes its deadline."""
    verdicts = detectors.deadline_status(
        ing.ingest(lines, ing.ORDER), 600, grace_seconds, delay_seconds=ORDER_DELAY
    )
    return _append(verdicts, output, checkpoint, trigger)


def deadline_status_by_timers(lines, output, checkpoint, trigger=None, grace_seconds=0) -> StreamingQuery:
    """``deadline_status`` with a timer per creation, for more open orders than memory holds."""
    with timers.timer_store(lines.sparkSession):
        verdicts = timers.deadline_status(ing.ingest(lines, ing.ORDER), 600, grace_seconds, delay_seconds=ORDER_DELAY)
        return _append(verdicts, output, checkpoint, trigger)
