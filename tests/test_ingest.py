"""Line parsing: field rules, trimming, strict numbers and times, reasons."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators import ingest as ing


def _lines(spark, lines):
    rows = [(i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "seq bigint, line string")
    return df.select("seq", F.current_timestamp().alias("arrived_at"), "line")


def _reasons(spark, layout, lines):
    parsed = ing.parse_lines(_lines(spark, lines), layout)
    return [r.reason for r in parsed.orderBy("seq").collect()]


def test_behavior_rules(spark):
    lines = [
        "7, 10 ,3,pv,1511658000,extra",
        "7,10,3,pv",
        "7,1.5,3,pv,1511658000",
        "7,10,3,pv,",
        "+7,10,3,\tcart\r,1511658000\r",
        "7a,10,3,pv,1511658000",
        "7,10,99999999999,pv,1511658000",
        "7,10,3,,1511658000",
        None,
        "",
        "   ",
        "7,10,3,ｐｖ,1511658000,,,",
    ]
    assert _reasons(spark, ing.BEHAVIOR, lines) == [
        None, "fields", "number", "fields", None, "number", "number", None,
        "null", "fields", "fields", None,
    ]
    rows = ing.ingest(_lines(spark, lines), ing.BEHAVIOR).orderBy("seq").collect()
    first = rows[0]
    assert (first.user_id, first.item_id, first.category_id, first.behavior) == (7, 10, 3, "pv")
    assert rows[1].user_id == 7 and rows[1].behavior == "cart"
    assert rows[2].behavior == ""
    assert rows[3].behavior == "ｐｖ"


def test_access_log_rules(spark):
    lines = [
        "192.0.2.1 - - 17/05/2015:10:05:03 +0800 GET /a",
        "192.0.2.1 - - [17/May/2015:10:05:03 +0000] GET /a",
        "192.0.2.1 - - 32/05/2015:10:05:03 +0000 GET /a",
        "192.0.2.1 - - 7/05/2015:10:05:03 +0000 GET /a",
        "192.0.2.1 - -  17/05/2015:10:05:03 +0000 GET /a",
        "192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET  /a",
        "192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET",
        "192.0.2.1 - - 17/05/2015:10:05:03 +0000 get /naïve?q=1 HTTP/1.1   ",
        "192.0.2.1 - - 29/02/2015:10:05:03 +0000 GET /a",
    ]
    assert _reasons(spark, ing.ACCESS, lines) == [
        None, "time", "time", "time", "time", None, "fields", None, "time",
    ]
    rows = ing.ingest(_lines(spark, lines), ing.ACCESS).orderBy("seq").collect()
    epoch = [r.seq for r in rows]
    assert epoch == [1, 6, 8]
    ts = ing.ingest(_lines(spark, lines[:1]), ing.ACCESS).select(F.unix_seconds("ts")).first()[0]
    assert ts == 1431857103  # 2015-05-17 10:05:03 UTC; the +0800 field is ignored
    assert rows[1].url == ""
    assert (rows[2].method, rows[2].url) == ("get", "/naïve?q=1")


def test_login_and_order_rules(spark):
    logins = ['1, "192.0.2.1", "fail", 1558430842', '1,ip,"fa"il",x', "x,ip,fail,1", "1,ip,fail"]
    assert _reasons(spark, ing.LOGIN, logins) == [None, "number", "number", "fields"]
    row = ing.ingest(_lines(spark, logins), ing.LOGIN).first()
    assert (row.user_id, row.ip, row.event_type) == (1, "192.0.2.1", "fail")
    orders = ['1,"pay",1558430842', "2,PAY,1558430842,extra", "3,pay,1.5", "4,pay,"]
    assert _reasons(spark, ing.ORDER, orders) == [None, None, "number", "fields"]
    types = [r.event_type for r in ing.ingest(_lines(spark, orders), ing.ORDER).orderBy("seq").collect()]
    assert types == ['"pay"', "PAY"]


def test_strict_ingest_fails_with_seq(spark):
    import pytest

    good = _lines(spark, ["7,10,3,pv,1511658000"])
    assert ing.ingest_or_fail(good, ing.BEHAVIOR).count() == 1
    bad = _lines(spark, ["7,10,3,pv,1511658000", "7,10,3,pv"])
    with pytest.raises(Exception, match="at seq 2"):
        ing.ingest_or_fail(bad, ing.BEHAVIOR).count()


def test_error_summary(spark):
    df = _lines(spark, ["7,10,3,pv,1511658000", None, "bad", "7,10,3,pv,1511658000"])
    row = ing.error_summary(df, ing.BEHAVIOR).first()
    assert (row.table_name, row.lines, row.valid, row.invalid, row.null_lines) == (
        "behavior_lines", 4, 2, 2, 1,
    )


def test_times_after_year_9999_are_kept(spark):
    """A time in milliseconds by mistake is a far but real time."""
    df = _lines(spark, ["7,10,1,pv,1772409600000", "7,10,1,pv,9223372036854", "7,10,1,pv,9223372036855"])
    kept = ing.ingest(df, ing.BEHAVIOR).select("seq", F.unix_seconds("ts").alias("s")).collect()
    assert sorted(map(tuple, kept)) == [(1, 1772409600000), (2, 9223372036854)]
