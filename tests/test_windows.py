"""Sliding windows, top-N, reports, means, and the approximate top-N bound."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, behavior_df, seconds
from tidemark.operators import ranking, windows
from tidemark.plans import queries


def _views(spark):
    rows = [
        (1, 1, 10, 1, "pv", T0), (2, 1, 10, 1, "pv", T0 + 299),
        (3, 1, 20, 2, "pv", T0 + 10), (4, 1, 30, 3, "pv", T0 + 10), (5, 1, 40, 4, "pv", T0 + 10),
        (6, 1, 40, 4, "pv", T0 + 300), (7, 1, 50, 5, "buy", T0 + 10),
    ]
    return behavior_df(spark, rows).where(F.col("behavior") == "pv")


def test_hot_items_windows(spark):
    counts = windows.sliding_counts(_views(spark), "item_id", 3600, 300)
    top = seconds(ranking.top_n_per_window(counts, "item_id", 3), "window_end")
    by_end = {}
    for end, rank, item, cnt in top:
        by_end.setdefault(end - T0, []).append((item, cnt))
    assert len(by_end) == 13 and len(top) == 37
    assert by_end[300] == [(10, 2), (20, 1), (30, 1)]
    for end in range(600, 3601, 300):
        assert by_end[end] == [(10, 2), (40, 2), (20, 1)]
    assert by_end[3900] == [(40, 1)]


def test_tumbling_and_mean(spark):
    rows = [(1, 1, 10, 1, "pv", 1), (2, 1, 10, 1, "pv", 2), (3, 1, 11, 1, "pv", 3599), (4, 1, 11, 1, "pv", 3600)]
    df = behavior_df(spark, rows)
    mean = {r.item_id: (r.views, r.mean_epoch_s) for r in windows.truncated_mean_seconds(df, "item_id").collect()}
    assert mean == {10: (2, 1.0), 11: (2, 3599.0)}
    hourly = seconds(windows.tumbling_counts(df, "item_id", 3600), "window_end")
    assert hourly == [(10, 3600, 2), (11, 3600, 1), (11, 7200, 1)]


def test_window_size_must_be_a_multiple(spark):
    with pytest.raises(ValueError):
        windows.sliding_counts(_views(spark), "item_id", 3600, 7)


def test_report_layout(spark):
    counts = windows.sliding_counts(_views(spark), "item_id", 3600, 300)
    top = ranking.top_n_per_window(counts, "item_id", 3)
    report = ranking.leaderboard(top, "item_id", ranking.ITEM_REPORT)
    first = report.orderBy("window_end").first().report
    assert first == (
        "\n" + "=" * 27 + "\n时间:2026-03-02 00:05:00.0\n"
        "No1:商品ID：10浏览量：2\nNo2:商品ID：20浏览量：1\nNo3:商品ID：30浏览量：1\n" + "=" * 47
    )
    url_report = ranking.leaderboard(
        top.withColumnRenamed("item_id", "url"), "url", ranking.URL_REPORT
    ).orderBy("window_end").first().report
    assert url_report.startswith("\n" + "=" * 41 + "\n时间：2026-03-02 00:05:00.0\nNo1:URL=10流量：2\n")
    assert url_report.endswith("=" * 41 + "\n")


def test_approx_hot_urls_bounds(spark, sf001):
    approx = queries.approx_hot_urls(spark, sf001)
    exact = queries.url_window_counts(spark, sf001)
    got = {}
    for r in approx.select(F.unix_micros("window_end").alias("e"), "rank", "url", "cnt").collect():
        got.setdefault(r.e, []).append((r.rank, r.url, r.cnt))
    counts = {}
    for r in exact.select(F.unix_micros("window_end").alias("e"), "url", "cnt").collect():
        counts.setdefault(r.e, {})[r.url] = r.cnt
    assert set(got) == set(counts)
    for end, rows in got.items():
        exact_counts = counts[end]
        total = sum(exact_counts.values())
        e = 0.01 * total
        ordered = sorted(exact_counts.values(), reverse=True)
        fifth = ordered[4] if len(ordered) >= 5 else 0
        sixth = ordered[5] if len(ordered) >= 6 else 0
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) == min(5, len(exact_counts))
        shown = {url for _, url, _ in rows}
        for _, url, cnt in rows:
            assert abs(cnt - exact_counts[url]) <= e
            assert exact_counts[url] >= fifth - 2 * e
        for url, c in exact_counts.items():
            if c > sixth + 2 * e:
                assert url in shown


def test_any_mergeable_aggregate(spark):
    rows = [(1, 1, 10, 0, "pv", T0), (2, 2, 10, 0, "pv", T0 + 299), (3, 9, 10, 0, "pv", T0 + 301), (4, 5, 11, 0, "pv", T0 + 3600)]
    found = windows.sliding_aggregates(
        behavior_df(spark, rows), ["item_id"], 600, 300, {"most": (F.max("user_id"), F.max), "total": (F.sum("user_id"), F.sum)}
    )
    assert seconds(found, "window_end") == [
        (10, T0 + 300, 2, 3), (10, T0 + 600, 9, 12), (10, T0 + 900, 9, 9), (11, T0 + 3900, 5, 5), (11, T0 + 4200, 5, 5),
    ]


def test_windows_are_built_after_the_last_shuffle(spark, sf0001):
    """Only a copy for a neighbouring stretch of time is made before it."""
    plan = queries.url_window_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    copies = [i for i, x in enumerate(plan) if "Generate explode(sequence(" in x]
    shuffles = [i for i, x in enumerate(plan) if "Exchange" in x]
    assert copies and copies[0] < shuffles[0]  # plans print the last step first


def test_top_n_compares_runs_of_windows(spark, sf0001):
    """Only keys that lead a block of windows are copied into its windows."""
    rows = [(i, 1, i * i % 7, 0, "pv", T0 + i * i * 37 % 9000) for i in range(400)]
    views = behavior_df(spark, rows)
    for size, slide in ((600, 5), (3600, 300), (1500, 300), (300, 300)):
        want = ranking.top_n_per_window(windows.sliding_counts(views, "item_id", size, slide), "item_id", 2)
        brute = {}
        for *_, item, _, _, s in rows:
            for end in range(s // slide * slide + slide, s // slide * slide + size + 1, slide):
                brute.setdefault(end, {}).setdefault(item, []).append(s)
        ranked = [
            (end, i + 1, item, len(seen))
            for end, items in brute.items()
            for i, (item, seen) in enumerate(sorted(items.items(), key=lambda x: (-len(x[1]), x[0]))[:2])
        ]
        got = seconds(windows.sliding_top_n(views, "item_id", size, slide, 2), "window_end")
        assert got == seconds(want, "window_end") == sorted(ranked)
    plan = queries.hot_urls(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    copies = next(i for i, x in enumerate(plan) if "Generate explode(sequence(" in x)
    assert any("WindowGroupLimit" in x for x in plan[copies:])  # plans print the last step first
