"""The command line runs a named query and writes its result."""

from __future__ import annotations

import pytest

from tidemark.__main__ import available, main
from tidemark.plans import queries


def test_lists_queries(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "hot_items:" in listed and "order_deadline_status:" in listed
    assert "hot_urls_report" in available()


def test_runs_a_query(spark, sf0001, tmp_path):
    out = str(tmp_path / "hot")
    assert main(["hot_items", sf0001, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["window_end", "rank", "item_id", "cnt"]
    assert written.count() == queries.hot_items(spark, sf0001).count()


def test_a_failed_query_leaves_the_old_output(spark, odd, tmp_path):
    out = str(tmp_path / "events")
    spark.range(3).write.parquet(out)
    with pytest.raises(Exception, match="malformed line in behavior_lines at seq"):
        main(["ingest_behavior_strict", odd, out])
    assert spark.read.parquet(out).count() == 3
