"""Lines whose time is near the limits of a timestamp are valid, so every query must survive them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.functions.time import MAX_EPOCH_SECONDS
from tidemark.plans import queries
from tidemark.sources.tables import LINE_TABLES, read_lines

ENDS = (MAX_EPOCH_SECONDS, -MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS - 1, -MAX_EPOCH_SECONDS + 1)
LINES = {
    "behavior_lines": "-5,-5,-5,pv,{}",
    "login_lines": "-5,10.9.9.9,fail,{}",
    "order_lines": "-5,create,{}",
}
# Figures over whole tables or days, which the added lines may change.
CHANGED = {"event_lag_quantiles", "ingest_error_summary", "visitors_hourly", "source_delay_windows", "order_timeout_rate_hourly"}
BATCH = [
    "item_window_counts", "item_hourly_counts", "category_window_counts", "visitors_hourly", "item_mean_event_time",
    "hot_items", "hot_items_report", "hot_items_corrections", "shopper_sessions", "login_rapid_failures",
    "login_failure_bursts", "login_failure_sequence", "login_failures_by_address", "login_breach_alerts",
    "order_payment_match", "payment_exceptions", "order_deadline_status", "order_deadline_status_grace",
    "order_eventually_paid", "order_timeout_rate_hourly", "late_lines", "event_lag_quantiles", "source_delay_windows",
]


@pytest.fixture(scope="module")
def extreme(spark, sf0001, tmp_path_factory):
    """The small tables with such lines added at their end."""
    folder = str(tmp_path_factory.mktemp("extreme"))
    for table in LINE_TABLES:
        lines = read_lines(spark, sf0001, table)
        last = lines.agg(F.max("seq"), F.max("arrived_at")).first()
        added = [(last[0] + 1 + i, last[1], LINES[table].format(x)) for i, x in enumerate(ENDS)] if table in LINES else []
        more = spark.createDataFrame(added, lines.schema)
        lines.unionByName(more).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", BATCH)
def test_other_rows_keep_their_results(spark, sf0001, extreme, name):
    query = getattr(queries, name)

    def rows(folder: str) -> Counter:
        found = query(spark, folder)  # times as text, since Python's own end in the year 9999
        return Counter(map(tuple, found.select([F.col(c).cast("string") for c in found.columns]).collect()))

    after = rows(extreme)
    assert name in CHANGED or not rows(sf0001) - after
