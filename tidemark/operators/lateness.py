"""Arrival lateness against an event-time watermark, and arrival delay.

A stream's watermark at a row is the greatest event time among the rows that
arrived before it (smaller ``seq``) minus a fixed delay. A row at or behind
that watermark is late: a streaming job may drop it from closed windows.
The greatest-so-far is a keyed scan over the whole table in ``seq`` order,
cut into slices of ``seq`` so that no task scans a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_SECOND, seconds_between
from tidemark.operators.scan import DEFAULT_ROWS_PER_SLICE, keyed_scan, max_before

# Watermark delays of the four streams, in seconds.
WATERMARK_DELAYS = {
    "behavior_lines": 1,
    "access_lines": 1,
    "login_lines": 3,
    "order_lines": 8,
}


def with_latest_seen(events: DataFrame, key: str, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Add ``_seen``: the greatest event time of the stream ``key`` among the rows
    that arrived earlier, in microseconds, or null."""
    return keyed_scan(
        events,
        key=[key],
        order=["seq"],
        position=F.col("seq"),
        scans=[max_before("_seen", F.unix_micros(F.col("ts")))],
        rows_per_slice=rows_per_slice,
        strict=True,
    )


def late_rows(
    events: DataFrame,
    delay_seconds: int | str,
    rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
    key: str = "table_name",
) -> DataFrame:
    """Rows at or behind the watermark of their stream ``key``.

    ``events`` has ``key``, ``seq`` and ``ts``. ``delay_seconds`` is a number
    or the name of a column holding one. Output: ``key``, ``seq``, ``ts``,
    ``watermark`` and ``behind_s`` (whole seconds, at least 0).
    """
    delay = F.col(delay_seconds) if isinstance(delay_seconds, str) else F.lit(delay_seconds)
    scanned = with_latest_seen(events, key, rows_per_slice)
    # null if it lies before the first timestamp, so that nothing is late
    watermark_us = F.try_subtract(F.col("_seen"), delay.cast("bigint") * F.lit(MICROS_PER_SECOND))
    late = scanned.where(F.unix_micros(F.col("ts")) <= watermark_us)
    behind_us = watermark_us.cast("decimal(20,0)") - F.unix_micros(F.col("ts"))
    return late.select(
        key,
        "seq",
        "ts",
        F.timestamp_micros(watermark_us).alias("watermark"),
        F.floor(behind_us / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("behind_s"),
    )


DEFAULT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def lag_quantiles(
    events: DataFrame,
    quantiles: dict[str, float] | None = None,
    accuracy: int = 10_000,
    key: str = "table_name",
) -> DataFrame:
    """Arrival delay ``arrived_at - ts`` in seconds per ``key``: exact row count
    and maximum, approximate quantiles with rank error at most rows/accuracy.

    The quantile sketch is built per task and merged, so the work stays
    spread even though there is one group per table.
    """
    quantiles = quantiles or DEFAULT_QUANTILES
    measured = events.select(key, seconds_between(F.col("arrived_at"), F.col("ts")).alias("_lag"))
    grouped = measured.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("_lag", list(quantiles.values()), accuracy).alias("_q"),
        F.max("_lag").alias("max_lag"),
    )
    return grouped.select(
        key,
        "rows",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(quantiles)],
        F.col("max_lag").cast("double").alias("max_lag"),
    )
