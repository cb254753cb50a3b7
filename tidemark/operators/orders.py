"""Order payment detectors over typed order events.

Input columns: ``seq``, ``order_id``, ``event_type``, ``ts``. ``create`` and
``pay`` match exactly; quoted or upper-case types are other events. Each
order's events are ordered by ``(ts, seq)``.

* :func:`payment_match` gives every creation its first later payment and
  calls it paid when that payment is less than ``within`` later.
* :func:`deadline_status` looks at each order once, at its first creation's
  deadline, and asks whether the first payment after it came in time.
* :func:`payment_exceptions` lists the payments that settle no creation in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_SECOND, floor_to_step, sooner_than
from tidemark.operators.scan import (
    DEFAULT_BUCKET_REACHES,
    DEFAULT_ROWS_PER_SLICE,
    keyed_scan,
    max_before,
    min_after,
    time_buckets,
)

CREATE = "create"
PAY = "pay"
PAID = "paid"
TIMEOUT = "timeout"
# Result texts of the payment match, paid and timed out.
MATCH_MESSAGES = {PAID: "payed successfully", TIMEOUT: "timeout"}
# Result texts of the deadline status, each with its leading space.
DEADLINE_MESSAGES = {PAID: " order payed successfully.", TIMEOUT: " order timeout."}

MATCH_COLUMNS = ("create_seq", "order_id", "create_ts", "pay_ts", "status", "message")
DEADLINE_COLUMNS = ("order_id", "create_ts", "pay_ts", "status", "message")


def payment_match(
    orders: DataFrame,
    within_seconds: int = 600,
    bucket_reaches: int = DEFAULT_BUCKET_REACHES,
) -> DataFrame:
    """One row per ``create``: its first later ``pay`` and whether it was in time.

    Other events are skipped. ``paid`` needs ``pay_ts < create_ts + within``
    (exactly ``within`` is a timeout). Two creations before one payment are
    both paid; a payment with no earlier creation gives nothing.
    """
    us = F.unix_micros(F.col("ts"))
    pay_pos = F.when(
        F.col("event_type") == PAY,
        F.struct(us.alias("us"), F.col("seq").alias("seq"), F.col("ts").alias("ts")),
    )
    near = time_buckets(
        orders.where(F.col("event_type").isin(CREATE, PAY)).withColumn("_pay_pos", pay_pos),
        "ts", within_seconds * MICROS_PER_SECOND, ahead=True, bucket_reaches=bucket_reaches,
        copied=F.col("event_type") == PAY,
    )
    # backwards in time, the earliest payment seen so far is the next one
    later = Window.partitionBy("order_id", "_bucket").orderBy(F.col("ts").desc(), F.col("seq").desc())
    first_pay = F.min("_pay_pos").over(later.rowsBetween(Window.unboundedPreceding, -1))
    scanned = near.withColumn("_pay", first_pay).where("_own")
    creates = scanned.where(F.col("event_type") == CREATE)
    paid = F.col("_pay.us").isNotNull()
    in_time = paid & sooner_than(within_seconds * MICROS_PER_SECOND, F.col("_pay.us"), us)
    status = F.when(in_time, F.lit(PAID)).otherwise(F.lit(TIMEOUT))
    return creates.select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.col("ts").alias("create_ts"),
        F.when(in_time, F.col("_pay.ts")).alias("pay_ts"),
        status.alias("status"),
        F.when(in_time, F.lit(MATCH_MESSAGES[PAID])).otherwise(F.lit(MATCH_MESSAGES[TIMEOUT])).alias("message"),
    )


def deadline_status(
    orders: DataFrame,
    timeout_seconds: int = 600,
    grace_seconds: int | None = 0,
) -> DataFrame:
    """At most one row per order, anchored on its first ``create``.

    No row when a ``pay`` comes before that creation. ``paid`` when the first
    payment after it has ``pay_ts <= create_ts + timeout + grace``; a
    ``grace_seconds`` of ``None`` accepts any later payment. Later creations
    and payments change nothing.

    This is a plain per-order aggregate of two conditional minimums, so it
    is combined map-side and no order's events meet in one task.
    """
    us = F.unix_micros(F.col("ts"))
    pos = F.struct(us.alias("us"), F.col("seq").alias("seq"), F.col("ts").alias("ts"))
    per_order = orders.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == CREATE, pos)).alias("_create"),
        F.min(F.when(F.col("event_type") == PAY, pos)).alias("_pay"),
    )
    anchored = per_order.where(
        F.col("_create").isNotNull()
        & (F.col("_pay").isNull() | (F.col("_pay") > F.col("_create")))
    )
    if grace_seconds is None:
        in_time = F.col("_pay").isNotNull()
    else:
        limit_us = (timeout_seconds + grace_seconds) * MICROS_PER_SECOND
        in_time = F.col("_pay").isNotNull() & sooner_than(limit_us + 1, F.col("_pay.us"), F.col("_create.us"))
    return anchored.select(
        "order_id",
        F.col("_create.ts").alias("create_ts"),
        F.when(in_time, F.col("_pay.ts")).alias("pay_ts"),
        F.when(in_time, F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("status"),
        F.when(in_time, F.lit(DEADLINE_MESSAGES[PAID])).otherwise(F.lit(DEADLINE_MESSAGES[TIMEOUT])).alias("message"),
    )


def payment_exceptions(
    orders: DataFrame, within_seconds: int = 600, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE
) -> DataFrame:
    """Payments that settle no creation in time, each with its reason.

    A payment is good if it is the first after the latest creation before it and
    less than ``within`` later. Events delivered again count once.
    """
    kind = F.col("event_type")
    events = orders.where(kind.isin(CREATE, PAY)).groupBy("order_id", "event_type", "ts").agg(F.min("seq").alias("seq"))
    place = F.struct("ts", "seq")
    create = F.when(kind == CREATE, place)
    seen = keyed_scan(
        events,
        key=["order_id"],
        order=["ts", "seq"],
        position=F.unix_micros("ts"),
        scans=[
            max_before("_create", create),
            max_before("_pay", F.when(kind == PAY, place)),
            min_after("_next_create", create),
        ],
        rows_per_slice=rows_per_slice,
    )
    waited = F.try_subtract(F.unix_micros("ts"), F.unix_micros("_create.ts"))  # null if beyond 64 bits
    reason = (
        F.when(F.col("_create").isNull() & F.col("_next_create").isNull(), F.lit("no create"))
        .when(F.col("_create").isNull(), F.lit("before create"))
        .when(F.col("_pay") > F.col("_create"), F.lit("repeat"))
        .when(F.coalesce(waited >= within_seconds * MICROS_PER_SECOND, F.lit(True)), F.lit("late"))
    )
    found = seen.where(kind == PAY).withColumn("reason", reason).where(F.col("reason").isNotNull())
    return found.select("seq", "order_id", F.col("ts").alias("pay_ts"), F.col("_create.ts").alias("create_ts"), "reason")


def timeout_rate_hourly(matches: DataFrame) -> DataFrame:
    """Per UTC hour of creation: creations, paid, timed out and the timeout share."""
    grouped = matches.groupBy(floor_to_step(F.col("create_ts"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count_if(F.col("status") == PAID).alias("paid"),
        F.count_if(F.col("status") == TIMEOUT).alias("timed_out"),
    )
    return grouped.select(
        "hour_start", "creates", "paid", "timed_out",
        (F.col("timed_out") / F.col("creates")).cast("double").alias("timeout_share"),
    )
