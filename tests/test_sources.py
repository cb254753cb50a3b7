"""Sources: topic records round trip, text logs as batch and stream."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators import ingest as ing
from tidemark.sources.streams import text_files
from tidemark.sources.tables import read_text_lines
from tidemark.sources.topics import decode_records, line_records
from tidemark.streaming.ingest import land_lines


def test_topic_records_round_trip(spark):
    # Made-up lines, including odd ones: padding, non-ASCII, empty and null.
    lines = ["1,2,3,pv,1772409600", "  7 ,8,9,ｐｖ,1\r", "", None, "naïve,ü,🙂"]
    df = spark.createDataFrame(list(enumerate(lines, 1)), "seq bigint, line string")
    records = line_records(df.withColumn("arrived_at", F.current_timestamp()), "hotitems")
    assert records.count() == 4
    row = records.where("seq = 5").first()
    assert row.topic == "hotitems" and row.key is None and bytes(row.value) == "naïve,ü,🙂".encode()
    back = decode_records(records.withColumn("timestamp", F.current_timestamp()))
    got = {r.seq: r.line for r in back.collect()}
    assert got == {i: line for i, line in enumerate(lines, 1) if line is not None}


def test_keyed_records(spark):
    df = spark.createDataFrame([(1, "a", 42)], "seq bigint, line string, user_id bigint")
    row = line_records(df, "t", key="user_id").first()
    assert bytes(row.key) == b"42"


def test_text_logs_batch_and_stream(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "a.txt").write_text("1,10,3,pv,1772409600\r\nbroken\n", encoding="utf-8")
    batch = read_text_lines(spark, str(folder))
    assert sorted(r.line for r in batch.collect()) == ["1,10,3,pv,1772409600\r", "broken"]
    parsed = ing.parse_lines(batch, ing.BEHAVIOR)
    assert sorted(str(r.reason) for r in parsed.collect()) == ["None", "fields"]
    out = tmp_path / "out"
    query = land_lines(
        text_files(spark, str(folder)), ing.BEHAVIOR, str(out / "rows"), str(out / "bad"), str(out / "ck")
    )
    query.awaitTermination()
    assert spark.read.parquet(str(out / "rows")).count() == 1
    assert [r.reason for r in spark.read.parquet(str(out / "bad")).collect()] == ["fields"]
