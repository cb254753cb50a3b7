"""Ordered scans per key that stay balanced when one key is huge.

Detectors need, for every event, facts about its neighbours in a per-key
order: the previous event, the next event matching a predicate, the largest
value seen so far. A plain ``Window.partitionBy(key)`` sends every event of a
key to one task, so a key holding a third of the data would run in one task.

* :func:`keyed_scan` cuts all events into ranges of their order position that hold
  about as many rows each, scans each (key, range) by itself and carries what the
  next ranges need in a summary with one row per key and range.
* :func:`time_buckets` is for detectors that only look a fixed time away. It
  groups by key and time bucket and copies the rows near a border into the
  neighbouring bucket, so one shuffle is enough.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import whole_steps

DEFAULT_ROWS_PER_SLICE = 2_000_000
# Slices of one scan, and the size of the sketch that finds their borders. Its ranks are
# off by about 1 in 20,000, a fraction of the smallest slice.
MAX_SLICES = 4096
SKETCH_SIZE = 32_768
# Bucket length as a multiple of the time that a detector looks away.
DEFAULT_BUCKET_REACHES = 6


def time_buckets(
    df: DataFrame, ts: str, reach_us: int, ahead: bool, bucket_reaches: int, copied: Column | None = None
) -> DataFrame:
    """Add ``_bucket`` and ``_own`` so that rows see ``reach_us`` beyond their bucket.

    Each row is in its own bucket (``_own`` true). With ``ahead``, rows less than
    ``reach_us`` after a bucket's end are copied into it, otherwise rows up to
    ``reach_us`` before its start. ``copied`` limits which rows are copied. A bucket
    is ``bucket_reaches`` times as long as the reach.
    """
    if bucket_reaches < 1:
        raise ValueError("a bucket must be at least as long as the reach")
    length = bucket_reaches * reach_us
    us = F.unix_micros(F.col(ts))
    place = F.pmod(us, F.lit(length))
    own = whole_steps(us, length)
    near, other = (place < reach_us, own - 1) if ahead else (place >= length - reach_us, own + 1)
    if copied is not None:
        near &= copied
    both = df.withColumn("_home", own).withColumn("_bucket", F.explode(F.when(near, F.array(own, other)).otherwise(F.array(own))))
    return both.withColumn("_own", F.col("_bucket") == F.col("_home")).drop("_home")


def slice_borders(positions: DataFrame, column: str, rows_per_slice: int) -> list[int]:
    """Positions that cut the rows into slices of about ``rows_per_slice``, from one pass.

    Few far-off positions therefore don't leave all other rows in one slice. Above
    ``MAX_SLICES`` times as many rows the slices get longer.
    """
    kept = F.kll_sketch_agg_bigint(column, F.lit(SKETCH_SIZE))  # about a megabyte at most
    n, sketch = positions.agg(F.count(column), kept).first()
    count = min(-(-n // rows_per_slice), MAX_SLICES)
    if count < 2:
        return []
    ranks = _constant_array([i / count for i in range(1, count)], "double")
    one = positions.sparkSession.createDataFrame([(bytes(sketch),)], "sketch binary")
    return sorted(set(one.select(F.kll_sketch_get_quantile_bigint("sketch", ranks)).first()[0]))


def _constant_array(values: list, kind: str) -> Column:
    """A constant array from one literal, since thousands of them make a slow plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def slice_of(position: Column, borders: list[int]) -> Column:
    """How many ``borders`` are not above ``position``, by binary search."""
    if not borders:
        return F.lit(0).cast("bigint")
    sorted_borders = _constant_array(borders, "bigint")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(borders).bit_length()))])

    def step(below: Column, size: Column) -> Column:
        return F.when(F.try_element_at(sorted_borders, below + size) <= position, below + size).otherwise(below)

    return F.aggregate(steps, F.lit(0), step).cast("bigint")


@dataclass(frozen=True)
class Scan:
    """One scan output column.

    ``kind`` is one of:

    * ``"prev"``: ``expr`` of the previous row of the key, null on its first row;
    * ``"next"``: ``expr`` of the next row, null on its last row;
    * ``"max_before"``: largest non-null ``expr`` over the earlier rows;
    * ``"min_after"``: smallest non-null ``expr`` over the later rows.
    """

    name: str
    kind: str
    expr: Column


def prev(name: str, expr: Column) -> Scan:
    return Scan(name, "prev", expr)


def next_(name: str, expr: Column) -> Scan:
    return Scan(name, "next", expr)


def max_before(name: str, expr: Column) -> Scan:
    return Scan(name, "max_before", expr)


def min_after(name: str, expr: Column) -> Scan:
    return Scan(name, "min_after", expr)


_KINDS = {"prev", "next", "max_before", "min_after"}


def keyed_scan(
    df: DataFrame,
    key: list[str],
    order: list[str],
    position: Column,
    scans: list[Scan],
    rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
    strict: bool = False,
    slices: str | None = None,
    keep_slices: bool = False,
) -> DataFrame:
    """Add one column per ``scans`` entry, computed in ``order`` within ``key``.

    ``position`` is an integer column that never decreases along ``order``
    (such as ``seq`` or the event time in microseconds). It is cut into slices of
    about ``rows_per_slice`` rows, which takes a first pass over the input for
    their borders. With ``strict`` and a single order column,
    "earlier" and "later" exclude rows with an equal order value (a range frame);
    otherwise rows are taken in order and ties are broken by the window sort.

    ``keep_slices`` keeps the slice column ``_slice`` in the output; a later
    scan over the same key and order can pass ``slices="_slice"`` to reuse
    it, which skips the pass for borders and keeps the data where the first
    scan's shuffle put it.
    """
    for s in scans:
        if s.kind not in _KINDS:
            raise ValueError(f"unknown scan kind {s.kind!r}")
    if rows_per_slice < 1:
        raise ValueError("rows_per_slice must be positive")
    if strict and len(order) != 1:
        raise ValueError("strict scans need a single order column")

    base = df.withColumn("_pos", position.cast("bigint"))
    for i, s in enumerate(scans):
        base = base.withColumn(f"_v{i}", s.expr)

    if slices is not None:
        sliced = base.withColumn("_slice", F.col(slices)) if slices != "_slice" else base
    else:
        sliced = base.withColumn("_slice", slice_of(F.col("_pos"), slice_borders(base, "_pos", rows_per_slice)))

    ordered = Window.partitionBy(*key, "_slice").orderBy(*order)
    # "after" runs backwards, since a frame that ends at the last row is computed anew for each row
    backwards = Window.partitionBy(*key, "_slice").orderBy(*[F.col(c).desc() for c in order])
    frame = (Window.unboundedPreceding, -1)
    before = ordered.rangeBetween(*frame) if strict else ordered.rowsBetween(*frame)
    after = backwards.rangeBetween(*frame) if strict else backwards.rowsBetween(*frame)

    local = sliced.withColumn("_first", F.lag(F.lit(1)).over(ordered).isNull())
    local = local.withColumn("_last", F.lead(F.lit(1)).over(ordered).isNull())
    for i, s in enumerate(scans):
        v = F.col(f"_v{i}")
        if s.kind == "prev":
            local = local.withColumn(f"_l{i}", F.lag(v).over(ordered))
        elif s.kind == "next":
            local = local.withColumn(f"_l{i}", F.lead(v).over(ordered))
        elif s.kind == "max_before":
            local = local.withColumn(f"_l{i}", F.max(v).over(before))
        else:
            local = local.withColumn(f"_l{i}", F.min(v).over(after))

    # Border facts of every slice of a key, then carried across slices.
    order_key = F.struct(*[F.col(c) for c in order])
    summary_aggs = []
    for i, s in enumerate(scans):
        v = F.col(f"_v{i}")
        if s.kind == "prev":
            summary_aggs.append(F.max_by(v, order_key).alias(f"_s{i}"))
        elif s.kind == "next":
            summary_aggs.append(F.min_by(v, order_key).alias(f"_s{i}"))
        elif s.kind == "max_before":
            summary_aggs.append(F.max(v).alias(f"_s{i}"))
        else:
            summary_aggs.append(F.min(v).alias(f"_s{i}"))
    # Taken from the windowed rows, which are already partitioned by
    # (key, slice): the summary reuses their shuffle instead of reading and
    # parsing the input once more.
    summary = local.groupBy(*key, "_slice").agg(*summary_aggs)
    across = Window.partitionBy(*key).orderBy("_slice")
    across_back = Window.partitionBy(*key).orderBy(F.col("_slice").desc())
    carries = []
    for i, s in enumerate(scans):
        v = F.col(f"_s{i}")
        if s.kind == "prev":
            carries.append(F.lag(v).over(across).alias(f"_c{i}"))
        elif s.kind == "next":
            carries.append(F.lead(v).over(across).alias(f"_c{i}"))
        elif s.kind == "max_before":
            carries.append(F.max(v).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_c{i}"))
        else:
            carries.append(F.min(v).over(across_back.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_c{i}"))
    carry = summary.select(*key, "_slice", *carries)

    joined = local.join(carry, on=[*key, "_slice"], how="left")
    out = joined
    for i, s in enumerate(scans):
        own, carried = F.col(f"_l{i}"), F.col(f"_c{i}")
        if s.kind == "prev":
            value = F.when(F.col("_first"), carried).otherwise(own)
        elif s.kind == "next":
            value = F.when(F.col("_last"), carried).otherwise(own)
        elif s.kind == "max_before":
            value = F.greatest(own, carried)
        else:
            value = F.least(own, carried)
        out = out.withColumn(s.name, value)
    helpers = ["_pos", "_first", "_last"] + ([] if keep_slices else ["_slice"])
    helpers += [f"_{p}{i}" for i in range(len(scans)) for p in "vlc"]
    return out.drop(*helpers)
