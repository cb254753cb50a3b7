"""The keyed ordered scan against brute force, with and without slicing."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.scan import keyed_scan, max_before, min_after, next_, prev, slice_borders, slice_of


@pytest.mark.parametrize("rows_per_slice,n", [(1_000_000, 400), (4, 400), (1, 400), (300, 2500)])
def test_scan_kinds(spark, rows_per_slice, n):
    rng = random.Random(rows_per_slice)
    rows = [(k, pos, rng.randint(-50, 50)) for pos in range(1, n) for k in [rng.choice([1, 1, 1, 2, 3])]]
    rows = [(k, pos, v if rng.random() > 0.1 else None) for k, pos, v in rows]
    df = spark.createDataFrame(rows, "k bigint, pos bigint, v bigint")
    out = keyed_scan(
        df, key=["k"], order=["pos"], position=F.col("pos"),
        scans=[prev("p", F.col("v")), next_("n", F.col("v")), max_before("mx", F.col("v")), min_after("mn", F.col("v"))],
        rows_per_slice=rows_per_slice,
    )
    got = {(r.k, r.pos): (r.p, r.n, r.mx, r.mn) for r in out.collect()}
    assert len(got) == len(rows)
    by_key = {}
    for k, pos, v in sorted(rows, key=lambda r: r[1]):
        by_key.setdefault(k, []).append((pos, v))
    for k, seq in by_key.items():
        for i, (pos, _) in enumerate(seq):
            before = [v for _, v in seq[:i] if v is not None]
            after = [v for _, v in seq[i + 1:] if v is not None]
            want = (
                seq[i - 1][1] if i else None,
                seq[i + 1][1] if i + 1 < len(seq) else None,
                max(before) if before else None,
                min(after) if after else None,
            )
            assert got[(k, pos)] == want, (k, pos)


def test_strict_scan_excludes_equal_positions(spark):
    rows = [(1, 1, 5), (1, 2, 9), (1, 2, 7), (1, 3, 1)]
    df = spark.createDataFrame(rows, "k bigint, pos bigint, v bigint")
    for slice_rows in (100, 1):
        out = keyed_scan(
            df, ["k"], ["pos"], F.col("pos"), [max_before("mx", F.col("v"))],
            rows_per_slice=slice_rows, strict=True,
        )
        got = sorted((r.pos, r.v, r.mx) for r in out.collect())
        assert got == [(1, 5, None), (2, 7, 5), (2, 9, 5), (3, 1, 9)]


def test_a_far_off_position_leaves_slices_even(spark):
    """One time in milliseconds among seconds, as a sender's mistake would give."""
    df = spark.range(4000).select((F.col("id") * 7).alias("pos")).union(spark.createDataFrame([(9_000_000_000_000_000_000,), (-(2**62),)], "pos long"))
    borders = slice_borders(df, "pos", 100)
    sizes = [r["count"] for r in df.groupBy(slice_of(F.col("pos"), borders).alias("s")).count().collect()]
    assert len(sizes) > 30 and max(sizes) <= 2 * 4002 / len(sizes)
