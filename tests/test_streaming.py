"""Streaming jobs on small made-up line files: exactly-once landing across a
restart, windows emitted on close, and detectors equal to batch."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import T0
from tidemark.operators import ingest as ing
from tidemark.operators import logins as batch_logins
from tidemark.sources.streams import line_files
from tidemark.streaming import jobs
from tidemark.streaming.sinks import LATE_SCHEMA, read_batches, write_late_counts

_SCHEMA = pa.schema([("seq", pa.int64()), ("arrived_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())])


def _write_chunk(folder, index, rows):
    os.makedirs(folder, exist_ok=True)
    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    table = pa.table(
        {"seq": [r[0] for r in rows], "arrived_at": [now] * len(rows), "line": [r[1] for r in rows]},
        schema=_SCHEMA,
    )
    path = os.path.join(folder, f"chunk-{index:04d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + index
    os.utime(path, (stamp, stamp))


def _read(spark, path):
    df = spark.read.parquet(path)
    return df.drop("batch")


def test_landing_is_exactly_once_across_restarts(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _write_chunk(src, 0, [(1, f"1,10,3,pv,{T0}"), (2, "bad line"), (3, None)])
    _write_chunk(src, 1, [(4, f"2,11,3,cart,{T0 + 1}")])
    args = (f"{out}/rows", f"{out}/quarantine", f"{out}/checkpoint")
    jobs.land_behavior(line_files(spark, src, 1), *args).awaitTermination()
    _write_chunk(src, 2, [(5, f"3,12,3,pv,{T0 + 2}"), (6, f"3,12,3,pv,{T0 + 2}")])
    jobs.land_behavior(line_files(spark, src, 1), *args).awaitTermination()
    jobs.land_behavior(line_files(spark, src, 1), *args).awaitTermination()
    rows = sorted(r.seq for r in _read(spark, f"{out}/rows").collect())
    assert rows == [1, 4, 5, 6]
    rejected = sorted((r.seq, r.reason) for r in _read(spark, f"{out}/quarantine").collect())
    assert rejected == [(2, "fields"), (3, "null")]


def test_windows_close_and_rank_once(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _write_chunk(src, 0, [(1, f"1,10,1,pv,{T0}"), (2, f"1,20,1,pv,{T0 + 10}"), (3, f"1,20,1,buy,{T0 + 20}")])
    _write_chunk(src, 1, [(4, f"1,20,1,pv,{T0 + 400}")])
    # A far-future line, made up for the test, ends the input and closes every window.
    _write_chunk(src, 2, [(5, "0,0,0,end,4102444800")])
    jobs.hot_items(line_files(spark, src, 1), f"{out}/top", f"{out}/checkpoint").awaitTermination()
    top = _read(spark, f"{out}/top").select(
        (F.unix_seconds("window_end") - T0).alias("end"), "rank", "item_id", "cnt"
    )
    got = sorted(tuple(r) for r in top.collect())
    assert got[:2] == [(300, 1, 10, 1), (300, 2, 20, 1)]
    assert (600, 1, 20, 2) in got and (600, 2, 10, 1) in got
    assert max(r[0] for r in got) == 3900
    assert len({(r[0], r[1]) for r in got}) == len(got)


def test_open_panes_are_kept_once_across_restarts(spark, tmp_path):
    """The state of URL windows holds a row per request, not one per window that it falls in."""
    src, out = str(tmp_path / "src"), str(tmp_path / "out")

    def request(minute: int, second: int, url: str) -> str:
        return f"10.0.0.1 - - 02/03/2026:00:{minute:02}:{second:02} +0000 GET {url}"

    def run() -> None:
        jobs.url_window_counts(line_files(spark, src, 1), f"{out}/counts", f"{out}/checkpoint").awaitTermination()

    _write_chunk(src, 0, [(1, request(0, 0, "/a")), (2, request(0, 1, "/a")), (3, request(1, 0, "/b"))])
    run()
    open_panes = spark.read.parquet(f"{out}/checkpoint-open-panes/batch=0")
    assert open_panes.count() == 2
    first = _read(spark, f"{out}/counts").select("url", F.unix_seconds("window_end") - T0, "cnt").collect()
    assert sorted(map(tuple, first)) == [("/a", end, 2) for end in range(5, 56, 5)]
    _write_chunk(src, 1, [(4, request(0, 2, "/a")), (5, request(30, 0, "/b"))])  # the first comes late
    run()
    rows = [tuple(r) for r in _read(spark, f"{out}/counts").select("url", F.unix_seconds("window_end") - T0, "cnt").collect()]
    late = [("/a", end, 3) for end in range(60, 601, 5)]
    assert sorted(rows) == [("/a", end, 2) for end in range(5, 56, 5)] + late + [("/b", end, 1) for end in range(65, 661, 5)]


def test_rapid_failures_stream_equals_batch_across_restart(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    chunk_a = [(1, f"7,ip,fail,{T0}"), (2, f"8,ip,fail,{T0}"), (3, f"7,ip,fail,{T0 + 1}")]
    chunk_b = [(4, f"7,ip,fail,{T0 + 2}"), (5, f"8,ip,success,{T0 + 1}"), (6, f"8,ip,fail,{T0 + 1}")]
    chunk_c = [(7, f"8,ip,fail,{T0 - 5}"), (8, f"7,ip,FAIL,{T0 + 2}"), (9, f"7,ip,fail,{T0 + 2}")]
    args = (f"{out}/warnings", f"{out}/checkpoint")
    _write_chunk(src, 0, chunk_a)
    jobs.rapid_failures(line_files(spark, src, 1), *args).awaitTermination()
    _write_chunk(src, 1, chunk_b)
    _write_chunk(src, 2, chunk_c)
    jobs.rapid_failures(line_files(spark, src, 1), *args).awaitTermination()
    streamed = _read(spark, f"{out}/warnings")
    lines = spark.createDataFrame(chunk_a + chunk_b + chunk_c, "seq bigint, line string")
    batch = batch_logins.rapid_failures(ing.ingest(lines.withColumn("arrived_at", F.current_timestamp()), ing.LOGIN))
    assert sorted(r.seq for r in streamed.collect()) == sorted(r.seq for r in batch.collect()) == [3, 4, 7]


def test_event_time_detectors_drop_only_late_rows(spark, tmp_path):
    src = str(tmp_path / "src")
    _write_chunk(src, 0, [(1, f"5,create,{T0}"), (2, f"6,create,{T0 + 1}")])
    _write_chunk(src, 1, [(3, f"5,pay,{T0 + 100}"), (4, f"7,create,{T0 + 200}")])
    # Order 6's payment arrives far behind the watermark and is dropped.
    _write_chunk(src, 2, [(5, f"7,other,{T0 + 2000}"), (6, f"6,pay,{T0 + 50}")])
    _write_chunk(src, 3, [(7, "-1,end,4102444800")])
    out = str(tmp_path / "out")
    jobs.deadline_status(line_files(spark, src, 1), f"{out}/d", f"{out}/dc").awaitTermination()
    verdicts = {r.order_id: r.status for r in _read(spark, f"{out}/d").collect()}
    assert verdicts == {5: "paid", 6: "timeout", 7: "timeout"}
    jobs.payment_match(
        line_files(spark, src, 1), f"{out}/paid", f"{out}/late", f"{out}/mc"
    ).awaitTermination()
    schema = "create_seq bigint, order_id bigint, create_ts timestamp, pay_ts timestamp, status string, message string"
    from pyspark.sql import types as T

    struct = T._parse_datatype_string(schema)
    paid = {r.create_seq for r in read_batches(spark, f"{out}/paid", struct).collect()}
    late = {r.create_seq for r in read_batches(spark, f"{out}/late", struct).collect()}
    assert paid == {1} and late == {2, 4}


def test_every_late_row_is_counted_over_a_long_run(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    # Five views of one item come two hours late in an early batch, a hundred batches before the end.
    _write_chunk(src, 0, [(1, f"1,10,1,pv,{T0}"), (2, f"1,10,1,pv,{T0 + 7200}")])
    _write_chunk(src, 1, [(3, f"1,10,1,pv,{T0 + 7250}")])
    _write_chunk(src, 2, [(4 + i, f"1,10,1,pv,{T0 + i}") for i in range(5)])
    for i in range(3, 105):
        _write_chunk(src, i, [(10 + i, f"1,10,1,pv,{T0 + 7300 + i}")])

    def count(folder):
        events = ing.ingest(line_files(spark, folder, 1), ing.BEHAVIOR)
        write_late_counts(events, f"{out}/late", f"{out}/checkpoint", 300, 1).awaitTermination()
        rows = read_batches(spark, f"{out}/late", LATE_SCHEMA).collect()
        return {r.batch_id: r.late_rows for r in rows if r.late_rows}, sum(r.rows for r in rows)

    assert count(src) == ({2: 5}, 110)
    _write_chunk(src, 105, [(500, f"1,10,1,pv,{T0}"), (501, f"1,10,1,pv,{T0 + 9000}")])
    late, rows = count(src)  # a restart takes up the watermark
    assert sum(late.values()) == 6 and rows == 112


def test_deadline_status_resumes_from_checkpoint(spark, tmp_path):
    chunks = [
        [(1, f"5,create,{T0}"), (2, f"6,create,{T0 + 10}"), (3, f"7,pay,{T0 + 11}")],
        [(4, f"5,pay,{T0 + 300}"), (5, f"7,create,{T0 + 20}")],
        [(6, f"8,create,{T0 + 700}"), (7, f"6,pay,{T0 + 900}")],
        [(8, f"8,pay,{T0 + 1000}"), (9, "-1,end,4102444800")],
    ]
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    for i, chunk in enumerate(chunks):
        _write_chunk(once, i, chunk)
    jobs.deadline_status(line_files(spark, once, 1), f"{once}-out", f"{once}-ck").awaitTermination()
    for i, chunk in enumerate(chunks[:2]):
        _write_chunk(twice, i, chunk)
    jobs.deadline_status(line_files(spark, twice, 1), f"{twice}-out", f"{twice}-ck").awaitTermination()
    for i, chunk in enumerate(chunks[2:], start=2):
        _write_chunk(twice, i, chunk)
    jobs.deadline_status(line_files(spark, twice, 1), f"{twice}-out", f"{twice}-ck").awaitTermination()

    def verdicts(path):
        return sorted((r.order_id, r.status) for r in _read(spark, path).collect())

    assert verdicts(f"{once}-out") == verdicts(f"{twice}-out") == [
        (5, "paid"), (6, "timeout"), (8, "paid"),
    ]
