"""Batch jobs that write folders: the text-log report job, routing by
status, the two-output pattern job and the all-or-nothing loader."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0
from tidemark.operators import ingest as ing
from tidemark.plans import jobs


def _lines(spark, lines):
    rows = [(i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "seq bigint, line string").withColumn(
        "arrived_at", F.current_timestamp()
    )


def test_hot_items_file_job_counts_rejects(spark, tmp_path):
    log = tmp_path / "log.txt"
    log.write_text(
        f"1,10,1,pv,{T0}\n1,10,1,pv,{T0 + 1}\r\nnot a line\n1,20,1,pv,{T0 + 2},extra\n2,30,1,buy,{T0}\n",
        encoding="utf-8",
    )
    report = jobs.hot_items_file_job(spark, str(log), str(tmp_path / "reports"))
    assert report.rejected == 1
    assert report.rows == 12
    first = spark.read.parquet(report.outputs["reports"]).orderBy("window_end").first().report
    assert "No1:商品ID：10浏览量：2\nNo2:商品ID：20浏览量：1\n" in first


def test_routing_and_pattern_job(spark, tmp_path):
    lines = _lines(spark, [f"1,create,{T0}", f"1,pay,{T0 + 5}", f"2,create,{T0}", f"3,pay,{T0}"])
    report = jobs.order_timeout_pattern_job(spark, lines, str(tmp_path / "paid"), str(tmp_path / "late"))
    assert report.rows == 2
    assert [r.order_id for r in spark.read.parquet(report.outputs["paid"]).collect()] == [1]
    assert [r.order_id for r in spark.read.parquet(report.outputs["timeout"]).collect()] == [2]
    from tidemark.operators import orders

    matches = orders.payment_match(ing.ingest(lines, ing.ORDER))
    routed = str(tmp_path / "routed")
    jobs.route_by_status(matches, routed)
    jobs.route_by_status(matches, routed)
    partitions = sorted(p for p in os.listdir(routed) if p.startswith("status="))
    assert partitions == ["status=paid", "status=timeout"]
    assert jobs.read_routed(spark, routed).count() == 2


def test_load_strict(spark, tmp_path):
    target = str(tmp_path / "typed")
    good = _lines(spark, [f"1,10,1,pv,{T0}", f"2,11,1,cart,{T0}"])
    assert jobs.load_strict(spark, good, ing.BEHAVIOR, target) == 2
    bad = _lines(spark, [f"1,10,1,pv,{T0}", "1,10,1,pv"])
    with pytest.raises(ValueError, match="at seq 2"):
        jobs.load_strict(spark, bad, ing.BEHAVIOR, target)
    assert spark.read.parquet(target).count() == 2
