"""Sliding event-time window aggregates, computed through panes.

A window is ``[end - size, end)`` for every ``end`` that is a multiple of the
slide, aligned to the epoch. Instead of copying every event into each of its
``size / slide`` windows, events are first aggregated per key and pane (one
slide long), map-side first. The panes are then dealt by key and a stretch of
time several windows long, and only inside those tasks merged into windows. A
hot key spreads over its stretches, and nothing is copied ``size / slide`` times
before a shuffle.

Counts need no merging by window either. A pane adds its count to a span of
consecutive windows, so a running sum over the starts and ends of a key's spans
gives runs of windows with the same count. Counting writes those runs out as
windows at the very end; ranking compares whole runs and never writes most of them out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_SECOND, whole_steps
from tidemark.operators.ranking import top_n_per_window


def _pane_index(ts: Column, slide_us: int) -> Column:
    return whole_steps(F.unix_micros(ts), slide_us)


def _with_window_end(merged: DataFrame, slide_us: int, *columns: str) -> DataFrame:
    """``columns`` with the time of ``_end`` as ``window_end``.

    Windows that end after the last time that a timestamp can hold are left out.
    """
    end = F.try_multiply(F.col("_end"), F.lit(slide_us))
    placed = merged.where(end.isNotNull()).withColumn("window_end", F.timestamp_micros(end))
    return placed.select(*columns)


# Window lengths in one stretch of time, whose windows one task builds per key.
WINDOWS_PER_STRETCH = 6

# An aggregate of events, and how its values for parts of a window are merged.
Mergeable = tuple[Column, Callable[[str], Column]]


def _checked_panes(size_seconds: int, slide_seconds: int) -> int:
    if size_seconds <= 0 or slide_seconds <= 0 or size_seconds % slide_seconds:
        raise ValueError("window size must be a positive multiple of the slide")
    return size_seconds // slide_seconds


def _merge_panes(per_pane: DataFrame, keys: list[str], panes: int, merges: dict[str, Column]) -> DataFrame:
    """Windows of ``panes`` panes from rows with ``_pane``: ``keys``, ``_end`` and ``merges``."""
    length = WINDOWS_PER_STRETCH * panes
    first, last = F.col("_pane") + 1, F.col("_pane") + panes
    stretches = F.array_distinct(F.array(F.floor(first / length), F.floor(last / length)))  # one or two
    dealt = per_pane.withColumn("_stretch", F.explode(stretches)).repartition(*keys, "_stretch")
    low = F.greatest(first, F.col("_stretch") * length)
    high = F.least(last, F.col("_stretch") * length + (length - 1))
    each = dealt.withColumn("_end", F.explode(F.sequence(low, high)))
    merged = each.groupBy(*keys, "_stretch", "_end").agg(*[m.alias(name) for name, m in merges.items()])
    return merged.drop("_stretch")


def count_spans(
    events: DataFrame, keys: list[str], size_seconds: int, slide_seconds: int, weight: Column | None = None, ts: str = "ts"
) -> DataFrame:
    """``keys``, ``_low``, ``_high``, ``_n``: each pane's count and the first and last window that it counts in.

    Windows are numbered by their end, in slides since 1970. ``weight`` is the count of a
    group of rows if that isn't their number. The spans of several inputs may be united.
    """
    panes = _checked_panes(size_seconds, slide_seconds)
    weight = F.count(F.lit(1)) if weight is None else weight
    per_pane = events.groupBy(*keys, _pane_index(F.col(ts), slide_seconds * MICROS_PER_SECOND).alias("_pane")).agg(weight.alias("_n"))
    return per_pane.select(*keys, (F.col("_pane") + 1).alias("_low"), (F.col("_pane") + panes).alias("_high"), "_n")


def _runs(spans: DataFrame, keys: list[str], panes: int) -> DataFrame:
    """``keys``, ``_low``, ``_high``, ``cnt``: runs of windows in which the spans add up to the same count above 0.

    No run is longer than a span, so than ``panes`` windows.
    """
    length = WINDOWS_PER_STRETCH * panes
    stretches = F.array_distinct(F.array(F.floor(F.col("_low") / length), F.floor(F.col("_high") / length)))  # one or two
    # the rows multiply after this shuffle, so its partitions must not be joined by their size before
    partitions = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = spans.withColumn("_stretch", F.explode(stretches)).repartition(partitions, *keys, "_stretch")
    low = F.greatest("_low", F.col("_stretch") * length)
    after = F.least("_high", F.col("_stretch") * length + (length - 1)) + 1
    changes = F.array(
        F.struct(low.alias("_low"), F.col("_n").alias("_change")), F.struct(after.alias("_low"), (-F.col("_n")).alias("_change"))
    )
    in_order = Window.partitionBy(*keys, "_stretch").orderBy("_low")
    summed = dealt.select(*keys, "_stretch", F.inline(changes)).select(
        *keys, "_low", (F.lead("_low").over(in_order) - 1).alias("_high"),
        F.sum("_change").over(in_order).cast("bigint").alias("cnt"),  # with all changes at the same window
    )
    return summed.where("cnt > 0 and _high >= _low")


def counts_of_spans(spans: DataFrame, keys: list[str], size_seconds: int, slide_seconds: int) -> DataFrame:
    """``keys``, ``window_end`` and ``cnt`` of every window with a count."""
    runs = _runs(spans, keys, _checked_panes(size_seconds, slide_seconds))
    each = runs.select(*keys, F.explode(F.sequence("_low", "_high")).alias("_end"), "cnt")
    return _with_window_end(each, slide_seconds * MICROS_PER_SECOND, *keys, "window_end", "cnt")


def top_n_of_spans(spans: DataFrame, key: str, size_seconds: int, slide_seconds: int, n: int) -> DataFrame:
    """``window_end``, ``rank``, ``key`` and ``cnt`` of the ``n`` most frequent keys of every window.

    Each run of windows is cut at multiples of powers of two, into a few blocks. A key's
    count is the same in a whole block, so one that ``n`` others beat there is in no
    window's top ``n``. Only what is left in the blocks is copied into their windows.
    """
    panes = _checked_panes(size_seconds, slide_seconds)
    stop, blocks = F.col("_high") + 1, []
    for level in range(panes.bit_length()):
        first, last = F.shiftright(F.col("_low") + ((1 << level) - 1), level), F.shiftright(stop, level)
        for odd, number in ((first, first), (last, last - 1)):
            block = F.struct(F.lit(level).alias("_level"), number.alias("_block"))
            blocks.append(F.when((first < last) & (odd.bitwiseAND(F.lit(1)) == 1), block))
    cut = _runs(spans, [key], panes).select(key, "cnt", F.inline(F.filter(F.array(*blocks), lambda b: b.isNotNull())))
    best = Window.partitionBy("_level", "_block").orderBy(F.col("cnt").desc(), F.col(key).asc())
    kept = cut.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= n)
    start = F.expr("shiftleft(_block, _level)")
    ends = F.sequence(start, F.expr("shiftleft(_block + 1, _level)") - 1)
    each = kept.select(key, "cnt", F.explode(ends).alias("_end"))
    return top_n_per_window(_with_window_end(each, slide_seconds * MICROS_PER_SECOND, key, "window_end", "cnt"), key, n)


def sliding_aggregates(
    events: DataFrame,
    keys: list[str],
    size_seconds: int,
    slide_seconds: int,
    aggregates: dict[str, Mergeable],
    ts: str = "ts",
) -> DataFrame:
    """``keys``, ``window_end`` and any mergeable ``aggregates`` per sliding window.

    Each aggregate is a pair: the expression over events, and the function that
    merges its values, such as ``(F.max("delay"), F.max)`` or
    ``(F.count("*"), F.sum)``. A mean is a merged sum over a merged count. Only
    non-empty windows appear, and none that ends after the last timestamp. ``size_seconds`` must be a whole multiple of
    ``slide_seconds``; tumbling windows have them equal.
    """
    panes = _checked_panes(size_seconds, slide_seconds)
    slide_us = slide_seconds * MICROS_PER_SECOND
    per_pane = events.groupBy(*keys, _pane_index(F.col(ts), slide_us).alias("_pane")).agg(
        *[made.alias(name) for name, (made, _) in aggregates.items()]
    )
    if panes == 1:
        merged = per_pane.withColumn("_end", F.col("_pane") + 1)
    else:
        merged = _merge_panes(per_pane, keys, panes, {name: merge(name) for name, (_, merge) in aggregates.items()})
    return _with_window_end(merged, slide_us, *keys, "window_end", *aggregates)


def sliding_counts(
    events: DataFrame,
    key: str,
    size_seconds: int,
    slide_seconds: int,
    ts: str = "ts",
    cnt: str = "cnt",
) -> DataFrame:
    """Events per ``key`` and sliding window: ``key``, ``window_end``, ``cnt``."""
    if size_seconds == slide_seconds:
        return sliding_aggregates(events, [key], size_seconds, slide_seconds, {cnt: (F.count(F.lit(1)), F.sum)}, ts)
    spans = count_spans(events, [key], size_seconds, slide_seconds, ts=ts)
    return counts_of_spans(spans, [key], size_seconds, slide_seconds).withColumnRenamed("cnt", cnt)


def sliding_top_n(
    events: DataFrame, key: str, size_seconds: int, slide_seconds: int, n: int, weight: Column | None = None, ts: str = "ts"
) -> DataFrame:
    """The ``n`` most frequent keys of every sliding window, as ``top_n_per_window`` ranks them."""
    return top_n_of_spans(count_spans(events, [key], size_seconds, slide_seconds, weight, ts), key, size_seconds, slide_seconds, n)


def missed_spans(
    events: DataFrame, key: str, size_seconds: int, slide_seconds: int, delay_seconds: int, seen: str = "_seen"
) -> DataFrame:
    """Spans that take from each window the events that arrived after it had closed.

    ``seen`` holds the greatest event time that arrived earlier, in microseconds. A
    window has closed once that is ``delay`` past its end.
    """
    panes = _checked_panes(size_seconds, slide_seconds)
    slide_us = slide_seconds * MICROS_PER_SECOND
    watermark = F.timestamp_micros(F.try_subtract(F.col(seen), F.lit(delay_seconds * MICROS_PER_SECOND)))
    placed = events.select(
        key, (_pane_index(F.col("ts"), slide_us) + 1).alias("_low"), _pane_index(watermark, slide_us).alias("_closed")
    )
    late = placed.where(F.col("_closed") >= F.col("_low"))
    last = F.least(F.col("_closed"), F.col("_low") + (panes - 1))
    return late.groupBy(key, "_low", last.alias("_high")).agg((-F.count(F.lit(1))).alias("_n"))


def tumbling_counts(events: DataFrame, key: str, size_seconds: int, ts: str = "ts") -> DataFrame:
    """Events per ``key`` and non-overlapping window of ``size_seconds``."""
    return sliding_counts(events, key, size_seconds, size_seconds, ts=ts)


def truncated_mean_seconds(events: DataFrame, key: str, ts: str = "ts") -> DataFrame:
    """Per ``key``: ``views`` and ``mean_epoch_s``, the integer mean of epoch seconds.

    The sum is exact (decimal) and the quotient drops its remainder before
    it becomes a double, so times 1 and 2 give 1.0.
    """
    total = F.sum(F.unix_seconds(F.col(ts)).cast("decimal(38,0)"))
    grouped = events.groupBy(key).agg(
        F.count(F.lit(1)).alias("views"), total.alias("_total")
    )
    return grouped.select(
        key,
        "views",
        F.expr("_total div views").cast("double").alias("mean_epoch_s"),
    )


def approx_sliding_top_n(
    events: DataFrame,
    key: str,
    size_seconds: int,
    slide_seconds: int,
    n: int,
    epsilon: float = 0.01,
    ts: str = "ts",
) -> DataFrame:
    """Top ``n`` keys per sliding window from bounded-error counts.

    Each pane keeps only its ``k = floor(1 / epsilon)`` largest exact counts,
    and a window's estimate of a key is the sum of its kept pane counts. A
    key dropped from a pane has at most the pane's (k+1)-th count there,
    which is at most ``pane_total / (k + 1)``; summed over the window the
    estimate is low by less than ``epsilon * window_total``. Only ``k`` rows
    per pane are fanned out to the windows, however many keys a pane holds.

    Output: ``window_end``, ``rank`` (1-based, by estimate descending, then
    ``key``), ``key`` and ``cnt``, the estimate.
    """
    if not 0 < epsilon < 1:
        raise ValueError("epsilon must lie in (0, 1)")
    kept_per_pane = int(1 / epsilon)
    panes_per_window = _checked_panes(size_seconds, slide_seconds)
    slide_us = slide_seconds * MICROS_PER_SECOND
    per_pane = events.groupBy(
        F.col(key), _pane_index(F.col(ts), slide_us).alias("_pane")
    ).agg(F.count(F.lit(1)).alias("_pane_cnt"))
    by_pane = Window.partitionBy("_pane").orderBy(F.col("_pane_cnt").desc(), F.col(key).asc())
    kept = per_pane.withColumn("_r", F.row_number().over(by_pane)).where(
        F.col("_r") <= kept_per_pane
    )
    spans = kept.select(
        key, (F.col("_pane") + 1).alias("_low"), (F.col("_pane") + panes_per_window).alias("_high"), F.col("_pane_cnt").alias("_n")
    )
    return top_n_of_spans(spans, key, size_seconds, slide_seconds, n)
