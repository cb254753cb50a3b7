"""Failed-login detectors: boundary cases, a five-event sample, and random
events against brute-force loops, with and without hot-key slicing."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, brute_bursts, brute_rapid, brute_sequence, logins_df, seconds
from tidemark.operators import logins


def _events(pattern, user=7):
    """pattern: (type, second offset) in arrival order."""
    return [(i + 1, user, "10.0.0.1", typ, T0 + s) for i, (typ, s) in enumerate(pattern)]


def _pairs(df):
    return [(a - T0, b - T0) for _, _, a, b in seconds(df.drop("message"), "first_fail_ts", "last_fail_ts")]


def _bursts(df):
    return [
        (a - T0, b - T0, n)
        for _, _, a, b, n in seconds(df.drop("message"), "first_fail_ts", "last_fail_ts")
    ]


CASES = [
    # pattern, rapid (2 s), bursts (2 s), sequence (10 s)
    ([("fail", 0), ("fail", 0)], [(0, 0)], [(0, 0, 2)], [(0, 0)]),
    ([("fail", 0), ("fail", 2)], [], [(0, 2, 2)], [(0, 2)]),
    ([("fail", 0), ("fail", 9)], [], [], [(0, 9)]),
    ([("fail", 0), ("fail", 10)], [], [], []),
    ([("fail", 0), ("other", 0), ("fail", 1)], [], [], []),
    ([("fail", 0), ("fail", 1), ("success", 2)], [(0, 1)], [], [(0, 1)]),
    ([("fail", 100), ("fail", 0)], [(100, 0)], [], []),
    ([("fail", 0), ("fail", 1), ("fail", 2), ("fail", 3)], [(0, 1), (1, 2), (2, 3)], [(0, 2, 3)], [(0, 1), (1, 2), (2, 3)]),
    ([("fail", 0), ("FAIL", 0), ("fail", 1)], [], [], []),
    ([("fail", 0), ("fail", 1), ("success", 3)], [(0, 1)], [(0, 1, 2)], [(0, 1)]),
]


@pytest.mark.parametrize("pattern,rapid,bursts,sequence", CASES)
def test_boundaries(spark, pattern, rapid, bursts, sequence):
    df = logins_df(spark, _events(pattern))
    assert _pairs(logins.rapid_failures(df)) == sorted(rapid)
    assert _bursts(logins.failure_bursts(df)) == sorted(bursts)
    assert _pairs(logins.failure_sequence(df)) == sorted(sequence)


def test_five_event_sample(spark):
    base = 1558430842
    rows = [
        (1, 1, "192.168.0.1", "fail", base),
        (2, 1, "192.168.0.2", "fail", base + 1),
        (3, 1, "192.168.0.3", "fail", base + 2),
        (4, 2, "192.168.10.10", "success", base + 3),
        (5, 2, "192.168.10.10", "success", base + 4),
    ]
    df = logins_df(spark, rows)
    want_pairs = [(1, 1, base, base + 1), (1, 1, base + 1, base + 2)]
    got = [(u, u, a, b) for _, u, a, b in seconds(logins.rapid_failures(df).drop("message"), "first_fail_ts", "last_fail_ts")]
    assert got == want_pairs
    bursts = seconds(logins.failure_bursts(df).drop("message"), "first_fail_ts", "last_fail_ts")
    assert bursts == [(1, 1, base, base + 2, 3)]
    # A success arriving second breaks the first pair in arrival order only.
    with_success = rows[:1] + [(6, 1, "192.168.0.3", "success", base + 3)] + rows[1:]
    with_success = [(i + 1, *r[1:]) for i, r in enumerate(with_success)]
    df2 = logins_df(spark, with_success)
    rapid = seconds(logins.rapid_failures(df2).drop("message"), "first_fail_ts", "last_fail_ts")
    assert [(a, b) for _, _, a, b in rapid] == [(base + 1, base + 2)]
    seq_pairs = seconds(logins.failure_sequence(df2).drop("message"), "first_fail_ts", "last_fail_ts")
    assert [(a, b) for _, _, a, b in seq_pairs] == [(base, base + 1), (base + 1, base + 2)]


def test_messages(spark):
    df = logins_df(spark, _events([("fail", 0), ("fail", 1), ("fail", 1)]))
    assert {r.message for r in logins.rapid_failures(df).collect()} == {"在2秒内连续两次登录失败。"}
    assert {r.message for r in logins.failure_sequence(df).collect()} == {"最近2次登陆连续2次登陆失败"}
    assert [r.message for r in logins.failure_bursts(df).collect()] == ["在2秒之内连续登录失败3次。"]


def _random_logins(seed, n=600, users=6):
    rng = random.Random(seed)
    seqs = rng.sample(range(1, 10 * n), n)
    rows = []
    for seq in seqs:
        user = rng.choice([1] * 4 + list(range(2, users + 1)))  # user 1 is hot
        typ = rng.choice(["fail"] * 5 + ["success", "logout", "FAIL"])
        rows.append((seq, user, f"10.0.0.{rng.randint(1, 3)}", typ, T0 + rng.randint(0, 90)))
    return rows


@pytest.mark.parametrize("rows_per_slice", [2_000_000, 7])
@pytest.mark.parametrize("seed", [1, 2])
def test_random_against_loops(spark, seed, rows_per_slice):
    rows = _random_logins(seed)
    df = logins_df(spark, rows)

    def strip(d, n):
        return [r[:n] for r in seconds(d.drop("message"), "first_fail_ts", "last_fail_ts")]

    assert strip(logins.rapid_failures(df, rows_per_slice=rows_per_slice), 4) == brute_rapid(rows)
    assert strip(logins.failure_sequence(df, bucket_reaches=1 if rows_per_slice < 10 else 6), 4) == brute_sequence(rows)
    assert strip(logins.failure_bursts(df, bucket_reaches=1 if rows_per_slice < 10 else 6), 5) == brute_bursts(rows)


@pytest.mark.parametrize("bucket_reaches", [1, 6])
@pytest.mark.parametrize("seed", [5, 6])
def test_bursts_across_buckets_of_long_runs(spark, seed, bucket_reaches):
    rng = random.Random(seed)
    rows, seq = [], 0
    for user in (1, 2, 3):
        t = T0
        for _ in range(120):
            t += rng.choice([0, 0, 1, 1, 2, 2, 3])  # mostly within the span: long runs
            seq += 1
            typ = "fail" if rng.random() < 0.92 else rng.choice(["success", "FAIL"])
            rows.append((seq, user, "10.0.0.1", typ, t))
    df = logins_df(spark, rows)
    got = logins.failure_bursts(df, bucket_reaches=bucket_reaches)
    got = [r[:5] for r in seconds(got.drop("message"), "first_fail_ts", "last_fail_ts")]
    assert got == brute_bursts(rows)


def test_a_run_of_a_million_failures_equals_a_loop(spark):
    """One user fails without a pause; the gaps repeat with a period that no burst divides."""
    n, gaps = 1_000_000, [0, 0, 1, 0, 0, 0, 1, 0, 0, 1, 2, 0, 1]
    at = F.element_at(F.array(*[F.lit(int(x)) for x in np.cumsum([0, *gaps[:-1]])]), (F.col("id") % len(gaps) + 1).cast("int"))
    time = F.timestamp_seconds(F.lit(T0) + F.floor(F.col("id") / len(gaps)) * sum(gaps) + at)
    df = spark.range(n).select(
        F.col("id").alias("seq"), F.lit(1).cast("long").alias("user_id"), F.lit("10.0.0.1").alias("ip"), F.lit("fail").alias("event_type"), time.alias("ts")
    )
    steps = np.append(0, np.cumsum(np.resize(gaps, n)))[:n]
    first, want = 0, []
    while first < n:
        behind = int(np.searchsorted(steps, steps[first] + 2, side="right"))
        if behind - first > 1:
            want.append((first, behind - first, int(steps[behind - 1]) + T0))
        first = behind
    got = logins.failure_bursts(df).select("seq", "fail_count", F.unix_seconds("last_fail_ts")).toPandas()
    assert sorted(map(tuple, got.to_numpy().tolist())) == want
