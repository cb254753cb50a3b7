"""Order detectors: boundary cases, a five-event sample and random events
against brute-force loops, with and without hot-key slicing."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, brute_deadline, brute_match, orders_df, seconds
from tidemark.operators import orders


def _events(pattern, order=5):
    return [(i + 1, order, typ, T0 + s) for i, (typ, s) in enumerate(pattern)]


def _match(df):
    return [r[4] for r in seconds(df.drop("message"), "create_ts", "pay_ts")]


def _deadline(df):
    return [r[3] for r in seconds(df.drop("message"), "create_ts", "pay_ts")]


CASES = [
    ([("create", 0), ("pay", 599)], ["paid"], ["paid"]),
    ([("create", 0), ("pay", 600)], ["timeout"], ["paid"]),
    ([("create", 0), ("pay", 601)], ["timeout"], ["timeout"]),
    ([("create", 0)], ["timeout"], ["timeout"]),
    ([("pay", 0)], [], []),
    ([("pay", 0), ("create", 5)], ["timeout"], []),
    ([("create", 0), ("create", 5), ("pay", 9)], ["paid", "paid"], ["paid"]),
    ([("create", 0), ("pay", 5), ("pay", 9)], ["paid"], ["paid"]),
    ([("create", 0), ('"pay"', 5), ("PAY", 6)], ["timeout"], ["timeout"]),
]


@pytest.mark.parametrize("pattern,match,deadline", CASES)
def test_boundaries(spark, pattern, match, deadline):
    df = orders_df(spark, _events(pattern))
    assert _match(orders.payment_match(df)) == match
    assert _deadline(orders.deadline_status(df)) == deadline


def test_five_event_sample(spark):
    base = 1558430842
    rows = [
        (1, 1, "create", base),
        (2, 2, "create", base + 1),
        (3, 2, "other", base + 3),
        (4, 2, "pay", base + 8),
        (5, 1, "pay", base + 1078),
    ]
    df = orders_df(spark, rows)
    match = {r.order_id: (r.status, r.message) for r in orders.payment_match(df).collect()}
    assert match == {1: ("timeout", "timeout"), 2: ("paid", "payed successfully")}
    strict = {r.order_id: r.status for r in orders.deadline_status(df, 600, 0).collect()}
    assert strict == {1: "timeout", 2: "paid"}
    graced = {r.order_id: r.status for r in orders.deadline_status(df, 600, 478).collect()}
    assert graced == {1: "paid", 2: "paid"}
    short = {r.order_id: r.status for r in orders.deadline_status(df, 600, 477).collect()}
    assert short == {1: "timeout", 2: "paid"}
    anytime = {r.order_id: r.message for r in orders.deadline_status(df, 600, None).collect()}
    assert anytime == {1: " order payed successfully.", 2: " order payed successfully."}


def _random_orders(seed, n=500, order_count=8):
    rng = random.Random(seed)
    seqs = rng.sample(range(1, 10 * n), n)
    rows = []
    for seq in seqs:
        order = rng.choice([1] * 5 + list(range(2, order_count + 1)))  # order 1 is hot
        typ = rng.choice(["create", "create", "pay", "pay", "other", "PAY"])
        rows.append((seq, order, typ, T0 + rng.randint(0, 2400)))
    return rows


@pytest.mark.parametrize("rows_per_slice", [2_000_000, 5])
@pytest.mark.parametrize("seed", [3, 4])
def test_random_against_loops(spark, seed, rows_per_slice):
    rows = _random_orders(seed)
    df = orders_df(spark, rows)
    got = [r[:5] for r in seconds(orders.payment_match(df, bucket_reaches=1 if rows_per_slice < 10 else 6).drop("message"), "create_ts", "pay_ts")]
    assert got == brute_match(rows)
    for grace in (0, 8, None):
        got = [r[:4] for r in seconds(orders.deadline_status(df, 600, grace).drop("message"), "create_ts", "pay_ts")]
        assert got == brute_deadline(rows, grace=grace)


def test_timeout_rate_hourly(spark):
    rows = _events([("create", 0), ("pay", 10), ("create", 3599), ("create", 3600)])
    matches = orders.payment_match(orders_df(spark, rows))
    got = seconds(orders.timeout_rate_hourly(matches), "hour_start")
    assert got == [(T0, 2, 1, 1, 0.5), (T0 + 3600, 1, 0, 1, 1.0)]


def test_many_events_of_one_order_in_one_bucket(spark):
    """200,000 events of one order within ten minutes: each creation finds its payment in linear time."""
    events = spark.range(200_000).select(
        F.col("id").alias("seq"), F.lit(1).cast("bigint").alias("order_id"),
        F.when(F.col("id") % 2 == 0, "create").otherwise("pay").alias("event_type"),
        F.timestamp_micros(F.lit(T0 * 1_000_000) + F.col("id") * 1000).alias("ts"),
    )
    began = time.monotonic()
    found = orders.payment_match(events).where("status = 'paid' and unix_micros(pay_ts) - unix_micros(create_ts) = 1000")
    assert found.count() == 100_000
    assert time.monotonic() - began < 60
