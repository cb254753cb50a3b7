"""Visits, guessed passwords, odd payments and topic jobs: boundary cases, short slices, whole tables."""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_same, duck_connection
from tests.helpers import T0, behavior_df, logins_df, orders_df, seconds
from tidemark.operators import orders, runs
from tidemark.plans import jobs, oracle_sql


def test_visits_end_after_more_than_half_an_hour(spark):
    rows = [(1, 7, 1, 1, "pv", T0), (2, 7, 2, 1, "buy", T0 + 1800), (3, 7, 1, 1, "PV", T0 + 3601)]
    got = seconds(runs.sessions(behavior_df(spark, rows)), "session_start", "session_end")
    assert got == [(7, T0, T0 + 1800, 2, 1, 0, 1, 2), (7, T0 + 3601, T0 + 3601, 1, 0, 0, 0, 1)]


def test_success_after_failures(spark):
    # Made-up logins: two quick failures, then a success; and a series broken by a gap of ten seconds.
    kinds = [("fail", 0), ("fail", 9), ("success", 18), ("fail", 50), ("fail", 60), ("success", 61)]
    rows = [(i, 1, f"ip{i % 2}", kind, T0 + s) for i, (kind, s) in enumerate(kinds)]
    got = seconds(runs.breaches(logins_df(spark, rows)), "success_ts", "first_fail_ts")
    assert got == [(2, 1, "ip0", T0 + 18, T0, 2, 2)]


def test_reasons_of_odd_payments(spark):
    rows = [
        (1, 1, "pay", T0), (2, 2, "pay", T0), (3, 2, "create", T0 + 1), (4, 2, "pay", T0 + 2), (5, 2, "pay", T0 + 2),
        (6, 2, "pay", T0 + 3), (7, 3, "create", T0), (8, 3, "pay", T0 + 600),
    ]
    got = [(r.seq, r.reason) for r in orders.payment_exceptions(orders_df(spark, rows)).orderBy("seq").collect()]
    assert got == [(1, "no create"), (2, "before create"), (6, "repeat"), (8, "late")]


def test_short_slices_change_nothing(spark):
    rng = random.Random(5)
    draw = [(i, rng.choice([1, 1, 1, 2, 3]), rng.randint(0, 3000)) for i in range(400)]
    logins = logins_df(spark, [(i, u, "a", rng.choice(["fail", "fail", "success"]), T0 + s) for i, u, s in draw])
    visits = behavior_df(spark, [(i, u, i % 5, 1, "pv", T0 + 100 * s) for i, u, s in draw])
    bought = orders_df(spark, [(i, u, rng.choice(["create", "pay"]), T0 + s) for i, u, s in draw])
    for found, df in ((runs.breaches, logins), (runs.sessions, visits), (orders.payment_exceptions, bought)):
        whole = sorted(map(tuple, found(df).collect()), key=str)
        assert whole and whole == sorted(map(tuple, found(df, rows_per_slice=7).collect()), key=str)


@pytest.mark.parametrize("job,sql", [
    (jobs.login_topic_replay, oracle_sql.LOGIN_TOPIC_REPLAY_SQL), (jobs.login_topic_rekey, oracle_sql.LOGIN_TOPIC_REKEY_SQL),
])
def test_topic_jobs(spark, sf0001, odd, job, sql):
    for folder in (sf0001, odd):
        assert_same(job(spark, folder), duck_connection(folder), sql)
