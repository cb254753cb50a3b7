"""Physical plans: batch queries stay in the JVM, top-N limits each task
before the shuffle, and scans read only the columns they need."""

from __future__ import annotations

import re

import pytest

from tidemark.operators import logins
from tidemark.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BATCH = [
    name for name in dir(queries)
    if not name.startswith("_") and callable(getattr(queries, name))
    and getattr(getattr(queries, name), "__module__", "") == queries.__name__
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_batch_plans(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["hot_items", "hot_urls", "approx_hot_urls"])
def test_top_n_limits_before_the_shuffle(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(queries.hot_items(spark, sf0001))
    assert "ReadSchema: struct<seq:bigint,line:string>" in plan
    lag = _plan(queries.event_lag_quantiles(spark, sf0001))
    assert "ReadSchema: struct<seq:bigint,arrived_at:timestamp,line:string>" in lag


def _few_rows_per_slice(spark, folder):
    return logins.rapid_failures(queries.ingest_logins(spark, folder), rows_per_slice=50)


@pytest.mark.parametrize(
    "query,exchange",
    [
        (_few_rows_per_slice, "user_id#, _slice#"), (queries.login_failure_sequence, "user_id#, _bucket#"),
        (queries.order_payment_match, "order_id#, _bucket#"),
        (lambda spark, folder: logins.burst_outcomes(queries.ingest_logins(spark, folder)), "user_id#, _bucket#"),
    ],
)
def test_events_of_a_hot_key_are_dealt_by_key_and_range(spark, sf0001, query, exchange):
    """Also when no side of a join is small enough to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = re.sub(r"#[0-9]+L?", "#", _plan(query(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = [x.strip(" :+-") for x in plan.splitlines()]
    windows = [i for i, x in enumerate(lines) if f"windowspecdefinition({exchange}, " in x]
    assert windows
    below = next(x for x in lines[windows[-1] :] if x.startswith("Exchange"))
    assert f"hashpartitioning({exchange}" in below
