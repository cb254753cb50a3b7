"""Watermark lateness and arrival-delay quantiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0
from tidemark.operators import lateness
from tidemark.plans import queries


def test_late_rows_strictly_earlier_seq(spark):
    rows = [("t", 1, T0 + 10), ("t", 2, T0 + 9), ("t", 3, T0 + 8), ("t", 3, T0 + 30), ("t", 4, T0 + 29), ("u", 1, T0)]
    df = spark.createDataFrame(rows, "table_name string, seq bigint, s bigint").select(
        "table_name", "seq", F.timestamp_seconds("s").alias("ts")
    )
    for slice_rows in (1_000_000, 1):
        got = sorted(
            (r.seq, r.behind_s)
            for r in lateness.late_rows(df, 1, rows_per_slice=slice_rows).collect()
        )
        # seq 2 is at the watermark (10 - 1); seq 3 rows see only max(10, 9) = 10.
        assert got == [(2, 0), (3, 1), (4, 0)]


def test_lag_quantile_ranks(spark, sf001):
    got = {r.table_name: r for r in queries.event_lag_quantiles(spark, sf001).collect()}
    assert set(got) == {"behavior_lines", "access_lines", "login_lines", "order_lines"}
    events = queries._all_valid_events(spark, sf001, keep=("arrived_at",))
    lags = events.select(
        "table_name",
        ((F.unix_micros("arrived_at") - F.unix_micros("ts")) / 1e6).alias("lag"),
    )
    per_table = {}
    for r in lags.collect():
        per_table.setdefault(r.table_name, []).append(r.lag)
    for name, values in per_table.items():
        values.sort()
        n = len(values)
        row = got[name]
        assert row.rows == n
        assert row.max_lag == pytest.approx(values[-1])
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{name} {col} is not a row's value"
            slack = 0.001 * n + 1
            assert any(abs(rank - q * n) <= slack for rank in ranks), (name, col)
