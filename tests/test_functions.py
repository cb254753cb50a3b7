"""Column helpers: Java-style splitting, control trimming, strict integers,
strict log times and time-zone independent rendering."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.functions import (
    parse_log_time,
    split_fields,
    strict_int32,
    strict_int64,
    strip_quotes,
    trim_control,
    utc_text,
)


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first().r


def test_split_drops_trailing_empty_fields(spark):
    assert _one(spark, lambda c: split_fields(c, ","), "a,,b,,") == ["a", "", "b"]
    assert _one(spark, lambda c: split_fields(c, ","), ",a") == ["", "a"]
    assert _one(spark, lambda c: split_fields(c, " "), "a  b ") == ["a", "", "b"]
    assert _one(spark, lambda c: split_fields(c, ","), None) is None


def test_trim_and_quotes(spark):
    assert _one(spark, trim_control, "\x00\t x y \r\n") == "x y"
    assert _one(spark, trim_control, " x") == " x"
    assert _one(spark, strip_quotes, ' "a "b" ') == " a b "


def test_strict_integers(spark):
    assert _one(spark, strict_int64, "+42") == 42
    assert _one(spark, strict_int64, "-0007") == -7
    assert _one(spark, strict_int64, "9223372036854775808") is None
    assert _one(spark, strict_int64, "1.5") is None
    assert _one(spark, strict_int64, " 12") is None
    assert _one(spark, strict_int64, "１２") is None
    assert _one(spark, strict_int64, "") is None
    assert _one(spark, strict_int32, "2147483648") is None
    assert _one(spark, strict_int32, "-2147483648") == -(2**31)


def test_log_time_is_strict_and_utc(spark):
    secs = lambda c: F.unix_seconds(parse_log_time(c))
    assert _one(spark, secs, "17/06/2019:10:05:03") == 1560765903
    for bad in ("31/02/2019:10:05:03", "7/06/2019:10:05:03", "17/06/2019:24:00:00",
                "17/06/2019:10:05:60", "17/Jun/2019:10:05:03", "17/06/2019:10:05:03 "):
        assert _one(spark, secs, bad) is None, bad


def test_utc_text_ignores_session_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    text = _one(spark, lambda c: utc_text(F.timestamp_seconds(c), "yyyy-MM-dd HH:mm:ss.S"), 1772413500, "bigint")
    assert text == "2026-03-02 01:05:00.0"
