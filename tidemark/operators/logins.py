"""Failed-login detectors over typed login events.

Input columns: ``seq``, ``user_id``, ``ip``, ``event_type``, ``ts``. A failure
is ``event_type == "fail"`` exactly; ``FAIL`` and ``Fail`` are other events.
Every detector scans each user's events in order, in slices or time buckets (see
:mod:`tidemark.operators.scan`), so a user with a huge share of the events is
spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_SECOND, sooner_than
from tidemark.operators.scan import DEFAULT_BUCKET_REACHES, DEFAULT_ROWS_PER_SLICE, keyed_scan, prev, time_buckets
from tidemark.session import written

FAIL = "fail"
# Warning texts: two failures within 2 s; a burst of N failures within 2 s;
# the last two logins both failed.
RAPID_MESSAGE = "在2秒内连续两次登录失败。"
BURST_MESSAGE_PREFIX = "在2秒之内连续登录失败"
BURST_MESSAGE_SUFFIX = "次。"
SEQUENCE_MESSAGE = "最近2次登陆连续2次登陆失败"

WARNING_COLUMNS = ("seq", "user_id", "first_fail_ts", "last_fail_ts", "message")


def _is_fail(event_type: Column) -> Column:
    return F.coalesce(event_type == F.lit(FAIL), F.lit(False))


def rapid_failures(
    logins: DataFrame,
    within_seconds: int = 2,
    message: str = RAPID_MESSAGE,
    rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
    order: tuple[str, ...] = ("seq", "ts"),
    position: Column | None = None,
    ids: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """Failures that arrive right after a failure of the same user, too soon.

    Per user in arrival (``seq``) order, a failure whose previous event was a
    failure gives a warning when ``ts < previous.ts + within``. Any other
    event in between breaks the pair; an earlier timestamp always warns. Another
    arrival ``order`` needs a ``position``, a number that never decreases along it;
    ``ids`` are the columns that name the later failure.
    """
    events = logins.withColumn("_fail", _is_fail(F.col("event_type")))
    scanned = keyed_scan(
        events,
        key=["user_id"],
        order=list(order),
        position=F.col("seq") if position is None else position,
        scans=[prev("_prev", F.struct(F.col("_fail").alias("fail"), F.col("ts").alias("ts")))],
        rows_per_slice=rows_per_slice,
    )
    near = sooner_than(within_seconds * MICROS_PER_SECOND, F.unix_micros("ts"), F.unix_micros("_prev.ts"))
    hit = F.col("_fail") & F.col("_prev.fail") & near
    return scanned.where(hit).select(
        *ids,
        "user_id",
        F.col("_prev.ts").alias("first_fail_ts"),
        F.col("ts").alias("last_fail_ts"),
        F.lit(message).alias("message"),
    )


def failure_sequence(
    logins: DataFrame,
    within_seconds: int = 10,
    message: str = SEQUENCE_MESSAGE,
    bucket_reaches: int = DEFAULT_BUCKET_REACHES,
) -> DataFrame:
    """Failures immediately preceded, in event time, by a failure less than
    ``within`` earlier. Rows of a user are ordered by ``(ts, seq)`` before
    the failure test, so any event in between breaks the pair."""
    events = logins.withColumn("_fail", _is_fail(F.col("event_type")))
    near = time_buckets(events, "ts", within_seconds * MICROS_PER_SECOND, ahead=False, bucket_reaches=bucket_reaches)
    ordered = Window.partitionBy("user_id", "_bucket").orderBy("ts", "seq")
    previous = F.lag(F.struct(F.col("_fail").alias("fail"), F.col("ts").alias("ts"))).over(ordered)
    scanned = near.withColumn("_prev", previous).where("_own")
    soon = sooner_than(within_seconds * MICROS_PER_SECOND, F.unix_micros("ts"), F.unix_micros("_prev.ts"))
    hit = F.col("_fail") & F.col("_prev.fail") & soon
    return scanned.where(hit).select(
        "seq",
        "user_id",
        F.col("_prev.ts").alias("first_fail_ts"),
        F.col("ts").alias("last_fail_ts"),
        F.lit(message).alias("message"),
    )


def burst_message(count: Column) -> Column:
    return F.concat(F.lit(BURST_MESSAGE_PREFIX), count.cast("string"), F.lit(BURST_MESSAGE_SUFFIX))


def burst_outcomes(
    logins: DataFrame, span_seconds: int = 2, bucket_reaches: int = DEFAULT_BUCKET_REACHES
) -> DataFrame:
    """For every failure, the burst that it would open.

    ``user_id``, ``seq``, ``ts`` and, for the burst, ``fail_count``, its last time ``last_ts``
    and whether another event ``broke`` it within the span. ``linked`` failures follow
    a failure by no more than the span, so they may be part of an earlier burst; all
    others surely open one. ``next_seq`` is the linked failure that comes right after
    the span, which opens the next burst if this failure opens one.

    This looks at most one span back and two ahead, so each time bucket is judged alone.
    """
    span_us = span_seconds * MICROS_PER_SECOND
    us = F.unix_micros("ts")
    events = logins.select("user_id", "seq", "ts", us.alias("_us"), _is_fail(F.col("event_type")).alias("_fail"))
    near = time_buckets(events, "ts", 3 * span_us, ahead=True, bucket_reaches=bucket_reaches)
    # a bucket answers for the events from one span after its start to one span after its end
    early = F.pmod(us, F.lit(3 * span_us * bucket_reaches)) < span_us
    near = near.withColumn("_own", F.col("_own") != early)

    key = ("user_id", "_bucket")
    ordered = Window.partitionBy(*key).orderBy("ts", "seq")
    before = F.lag(F.struct("_fail", "_us")).over(ordered)
    linked = F.col("_fail") & before["_fail"] & sooner_than(span_us + 1, F.col("_us"), before["_us"])
    near = near.withColumn("linked", F.coalesce(linked, F.lit(False))).withColumn("_n", F.row_number().over(ordered))
    near = near.withColumn("_fails", F.count_if("_fail").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))

    # each failure also asks a question at the end of its span, behind all events of that time
    end = F.coalesce(F.try_add(F.col("_us"), F.lit(span_us)), F.lit(2**63 - 1))
    asks = F.col("_fail") & F.col("_own")
    times = F.array_compact(F.array(F.struct(F.lit(0).alias("ask"), F.col("_us").alias("at")), F.when(asks, F.struct(F.lit(1).alias("ask"), end.alias("at")))))
    both = near.withColumn("_t", F.explode(times)).withColumn("_at", F.col("_t.at")).withColumn("_ask", F.col("_t.ask"))
    event = F.col("_ask") == 0
    so_far = Window.partitionBy(*key).orderBy("_at", "_ask", "_n").rowsBetween(Window.unboundedPreceding, 0)
    backwards = Window.partitionBy(*key).orderBy(F.desc("_at"), F.desc("_ask"), F.desc("_n"))
    following = F.min(F.when(event, F.struct("_n", "linked", "seq"))).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    other = F.max(F.when(event & ~F.col("_fail"), F.col("_n"))).over(so_far)
    seen = both.select(
        "user_id", "seq", "ts", "linked", "_ask", "_n", "_fails",
        F.max(F.when(event, F.col("_fails"))).over(so_far).alias("_last"),
        F.max(F.when(event & F.col("_fail"), F.col("ts"))).over(so_far).alias("last_ts"),
        F.coalesce(other > F.col("_n"), F.lit(False)).alias("broke"),
        following.alias("_next"),
    ).where("_ask = 1")
    goes_on = ~F.col("broke") & F.col("_next.linked")
    return seen.select(
        "user_id", "seq", "ts", "linked", "last_ts", "broke",
        (F.col("_last") - F.col("_fails") + 1).alias("fail_count"), F.when(goes_on, F.col("_next.seq")).alias("next_seq"),
    )


def failure_bursts(
    logins: DataFrame, span_seconds: int = 2, min_count: int = 2, bucket_reaches: int = DEFAULT_BUCKET_REACHES
) -> DataFrame:
    """Bursts of at least ``min_count`` failures within ``span`` of the first.

    Per user in ``(ts, seq)`` order: a failure opens a burst when none is
    open; a failure with ``ts <= first + span`` joins it; an open burst whose
    first failure is more than ``span`` earlier than the next event closes,
    and a non-failure that comes while it is open discards it. The end of
    input closes the open burst.

    Which failures open a burst is found by pointer doubling: each points to the one
    that would open the next burst, and every round follows the pointers of those found
    so far and doubles all jumps. A row never holds more than one failure, and a series
    of a million bursts takes 20 rounds. Runs jobs for the rounds when called.
    """
    outcomes = written(burst_outcomes(logins, span_seconds, bucket_reaches), "bursts")
    jumps = outcomes.where("next_seq is not null").select("user_id", "seq", "next_seq")
    found = outcomes.where("not linked").select("user_id", "seq")
    follows = []
    while True:
        hop = written(found.join(jumps, ["user_id", "seq"]).select("user_id", F.col("next_seq").alias("seq")), "burst-starts")
        if hop.isEmpty():
            break
        follows.append(hop)
        found = found.unionByName(hop)
        further = jumps.select("user_id", F.col("seq").alias("next_seq"), F.col("next_seq").alias("_far"))
        jumps = jumps.join(further, ["user_id", "next_seq"]).select("user_id", "seq", F.col("_far").alias("next_seq"))
        jumps = written(jumps, "burst-jumps")
    bursts = outcomes.where("not linked")
    if follows:
        bursts = bursts.unionByName(outcomes.join(reduce(DataFrame.unionByName, follows), ["user_id", "seq"], "left_semi"))
    return bursts.where(~F.col("broke") & (F.col("fail_count") >= min_count)).select(
        "seq", "user_id", F.col("ts").alias("first_fail_ts"), F.col("last_ts").alias("last_fail_ts"), "fail_count",
        burst_message(F.col("fail_count")).alias("message"),
    )


def warning_summary(warnings: DataFrame, logins: DataFrame) -> DataFrame:
    """Per warned user: warnings, distinct failing addresses and time span."""
    per_user = warnings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("warnings"),
        F.min("first_fail_ts").alias("first_fail_ts"),
        F.max("last_fail_ts").alias("last_fail_ts"),
    )
    ips = (
        logins.where(_is_fail(F.col("event_type")))
        .groupBy("user_id")
        .agg(F.count_distinct("ip").alias("distinct_ips"))
    )
    joined = per_user.join(ips, on="user_id", how="left")
    return joined.select(
        "user_id",
        "warnings",
        F.coalesce(F.col("distinct_ips"), F.lit(0)).cast("bigint").alias("distinct_ips"),
        "first_fail_ts",
        "last_fail_ts",
    )
