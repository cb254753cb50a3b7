"""Runs of neighbouring events of one key: visits, guessed passwords and what follows them.

A run goes on while each event is linked to the one before it. Both scans that
find the runs work in slices of time, so a key with a huge share of the events
is spread over many tasks, however long its runs are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_SECOND, sooner_than
from tidemark.operators.logins import FAIL
from tidemark.operators.scan import DEFAULT_ROWS_PER_SLICE, keyed_scan, max_before, next_, prev
from tidemark.session import written

SUCCESS = "success"


def linked_runs(events: DataFrame, key: str, fact: Column, linked: Column, rows_per_slice: int) -> DataFrame:
    """Add ``_run``, the time and ``seq`` of the first event of each event's run.

    Events of a ``key`` are taken in ``(ts, seq)`` order. Each sees the ``fact`` of
    the one before it as ``_prev``, from which ``linked`` tells whether it goes on
    with the same run.
    """
    time = F.unix_micros("ts")
    scan = {"key": [key], "order": ["ts", "seq"], "position": time, "rows_per_slice": rows_per_slice}
    near = keyed_scan(events, scans=[prev("_prev", fact)], keep_slices=True, **scan)
    start = F.when(~F.coalesce(linked, F.lit(False)), F.struct(time.alias("us"), F.col("seq").alias("seq")))
    begun = near.withColumn("_start", start).drop("_prev")
    found = keyed_scan(begun, scans=[max_before("_before", F.col("_start"))], slices="_slice", **scan)
    return found.withColumn("_run", F.coalesce("_start", "_before")).drop("_start", "_before")


def sessions(behavior: DataFrame, gap_seconds: int = 1800, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """One row per visit: a user's events with no more than ``gap`` between them."""
    time = F.unix_micros("ts")
    # a difference too large for 64 bits is null, which starts a new visit
    near = F.try_subtract(time, F.col("_prev")) <= gap_seconds * MICROS_PER_SECOND
    events = linked_runs(behavior, "user_id", time, near, rows_per_slice)
    return events.groupBy("user_id", "_run").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("behavior") == "pv").alias("page_views"),
        F.count_if(F.col("behavior") == "cart").alias("carts"),
        F.count_if(F.col("behavior") == "buy").alias("buys"),
        F.count_distinct("item_id").alias("items"),
    ).drop("_run")


def breaches(
    logins: DataFrame,
    within_seconds: int = 10,
    min_failures: int = 2,
    rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
) -> DataFrame:
    """Successful logins right after at least ``min_failures`` failures in a row.

    Each failure must come less than ``within`` before the next event; any other
    event in between ends the series.
    """
    time, kind = F.unix_micros("ts"), F.col("event_type")
    fact = F.struct((kind == FAIL).alias("fail"), time.alias("us"))
    near = F.col("_prev.fail") & (F.try_subtract(time, F.col("_prev.us")) < within_seconds * MICROS_PER_SECOND)
    events = linked_runs(logins, "user_id", fact, near, rows_per_slice)
    # only failures are followed by a linked event, so a run has at most one success, its last event
    runs = events.groupBy("user_id", "_run").agg(
        F.max(F.when(kind == SUCCESS, F.struct("seq", "ip", "ts"))).alias("_end"),
        F.min(F.when(kind == FAIL, F.col("ts"))).alias("first_fail_ts"),
        F.count_if(kind == FAIL).alias("fail_count"),
        F.count_distinct(F.when(kind == FAIL, F.col("ip"))).alias("fail_ips"),
    )
    return runs.where(F.col("_end").isNotNull() & (F.col("fail_count") >= min_failures)).select(
        "_end.seq", "user_id", "_end.ip", F.col("_end.ts").alias("success_ts"), "first_fail_ts", "fail_count", "fail_ips"
    )


def page_flow(requests: DataFrame, gap_seconds: int = 1800, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Per URL: its requests, the visits that begin and end there, and the page that most often follows.

    A visit is a series of requests from one address with no more than ``gap`` between them.
    Only other URLs count as following; of equally frequent ones the smallest is taken.
    """
    time, gap_us = F.unix_micros("ts"), gap_seconds * MICROS_PER_SECOND
    near = keyed_scan(
        requests, ["ip"], ["ts", "seq"], time,
        [prev("_prev", time), next_("_next", F.struct(time.alias("us"), "url"))], rows_per_slice=rows_per_slice,
    )
    goes_on = F.coalesce(sooner_than(gap_us + 1, F.col("_next.us"), time), F.lit(False)) & F.col("_next").isNotNull()
    came = F.coalesce(sooner_than(gap_us + 1, time, F.col("_prev")), F.lit(False))
    then = F.when(goes_on & (F.col("_next.url") != F.col("url")), F.col("_next.url"))
    steps = near.groupBy("url", then.alias("next_url")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~came).alias("entries"), F.count_if(~goes_on).alias("exits")
    )
    likely = F.min(F.when(F.col("next_url").isNotNull(), F.struct((-F.col("n")).alias("n"), "next_url")))
    flow = steps.groupBy("url").agg(
        F.sum("n").alias("requests"), F.sum("entries").alias("entries"), F.sum("exits").alias("exits"), likely.alias("_next")
    )
    return flow.select("url", "requests", "entries", "exits", "_next.next_url", F.coalesce(-F.col("_next.n"), F.lit(0)).alias("next_cnt"))


def requests_after(
    alerts: DataFrame, requests: DataFrame, within_seconds: int = 3600, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE
) -> DataFrame:
    """Requests that an address made less than ``within`` after an alert, each with the latest one.

    ``alerts`` come from ``breaches``. Both are put in one order of time per address, so an
    address with many of each is not compared pair by pair. An empty address matches nothing.
    """
    known = written(alerts.where("ip <> ''"), "alerts")
    theirs = requests.join(known.select("ip").distinct(), "ip", "left_semi")
    alert = F.struct("success_ts", F.col("seq").alias("breach_seq"), "user_id")
    rows = known.select("ip", F.col("success_ts").alias("ts"), F.lit(0).alias("_kind"), "seq", alert.alias("_alert"))
    rows = rows.unionByName(theirs.select("ip", "ts", F.lit(1).alias("_kind"), "seq", "method", "url"), allowMissingColumns=True)
    found = keyed_scan(
        rows, ["ip"], ["ts", "_kind", "seq"], F.unix_micros("ts"), [max_before("_latest", F.col("_alert"))], rows_per_slice=rows_per_slice
    )
    soon = sooner_than(within_seconds * MICROS_PER_SECOND, F.unix_micros("ts"), F.unix_micros("_latest.success_ts"))
    return found.where((F.col("_kind") == 1) & soon).select(
        "seq", "ip", "ts", "method", "url", "_latest.breach_seq", "_latest.user_id", "_latest.success_ts"
    )
