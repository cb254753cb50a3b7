"""Jobs that keep numbers, tables and partitions in step across stops. All events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from unittest import mock

from tests.compare import assert_same, duck_connection
from tests.helpers import T0
from tidemark.operators import ingest as ing
from tidemark.operators import ranking, windows
from tidemark.plans import jobs as batch_jobs
from tidemark.plans.oracle_sql import ORDER_RESULTS_PUBLISH_SQL
from tidemark.sources import topics
from tidemark.sources.streams import line_files, log_files
from tidemark.streaming import jobs


def _finish(started) -> None:
    for query in started if isinstance(started, tuple) else (started,):
        query.awaitTermination()


def _add(spark, folder, number, rows, schema) -> None:
    """One more file of a stream, newer than those before it."""
    path = f"{folder}/part-{number}.parquet"
    spark.createDataFrame(rows, schema).toPandas().to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)
    os.utime(path, (T0 + number, T0 + number))


def test_log_lines_are_numbered_on_after_a_stop(spark, tmp_path):
    log, base = tmp_path / "log", str(tmp_path)
    log.mkdir()
    parts = [
        f'1,"a","fail",{T0}\n\nnonsense\r\n1,"b","fail",{T0 + 1}\n',
        f'2,"a","fail",{T0}\n1,"a","fail",{T0 + 2}\n',
        "\n\n",
        f'2,"a","fail",{T0 + 1}\n1,"a","success",{T0 + 3}\n1,"a","fail",{T0 + 3}\n',
    ]
    for i, text in enumerate(parts):
        path = log / f"{9 - i}.log"  # names don't tell the order, times do
        path.write_bytes(text.encode())
        os.utime(path, (T0 + i, T0 + i))
        if i in (1, 3):
            _finish(jobs.log_rapid_failures(log_files(spark, str(log), 1), f"{base}/lines", f"{base}/out", f"{base}/checkpoint"))
    lines = spark.read.parquet(f"{base}/lines").orderBy("seq").collect()
    assert [(r.seq, r.line) for r in lines] == list(enumerate("".join(parts).split("\n")[:-1], 1))
    got = {(r.line_no, r.user_id) for r in spark.read.parquet(f"{base}/out").collect()}
    assert got == {(4, 1), (6, 1), (9, 2)}


def test_late_views_correct_the_table(spark, tmp_path):
    source, base = tmp_path / "in", str(tmp_path)
    source.mkdir()
    schema, now = "seq long, arrived_at timestamp, line string", dt.datetime(2026, 3, 2)
    times = [[0, 10, 400], [8000, 8000, 20], [30, 30, 20_000]]  # the last ones are hours late
    seq = 0
    for i, chunk in enumerate(times):
        rows = []
        for t in chunk:
            seq += 1
            rows.append((seq, now, f"1,{seq % 2 + 10},3,pv,{T0 + t}"))
        _add(spark, source, i, rows, schema)
        if i:
            _finish(jobs.live_hot_items(line_files(spark, str(source), 1), f"{base}/table", f"{base}/counts", f"{base}/checkpoint"))
    views = ing.ingest(spark.read.parquet(str(source)), ing.BEHAVIOR)
    want = ranking.top_n_per_window(windows.sliding_counts(views, "item_id", 3600, 300), "item_id", 3)
    got = spark.read.parquet(f"{base}/table").select(want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_warning_waits_for_the_partition_that_lags(spark, tmp_path):
    """Partition 1 is an hour behind and delivers the event between two failures only after a stop."""
    schema = "stored_at timestamp, topic_partition long, topic_offset long, line string"
    base, at = str(tmp_path), lambda s: dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s)
    far = dt.datetime(2100, 1, 1)

    def run() -> set:
        streams = []
        for p in (0, 1):
            reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            streams.append(reader.parquet(f"{base}/{p}"))
        _finish(jobs.topic_rapid_failures(streams, f"{base}/out", f"{base}/rejected", f"{base}/checkpoint"))
        return {(r.topic_partition, r.topic_offset) for r in spark.read.parquet(f"{base}/out").collect()}

    for p in (0, 1):
        os.mkdir(f"{base}/{p}")
    _add(spark, f"{base}/0", 0, [(at(3600), 0, 5, f"1,a,fail,{T0}"), (at(3602), 0, 6, f"1,a,fail,{T0 + 1}")], schema)
    _add(spark, f"{base}/1", 0, [(at(0), 1, 5, f"2,a,fail,{T0}"), (at(0), 1, 6, "nonsense")], schema)
    assert run() == set()
    _add(spark, f"{base}/0", 1, [(at(3602), 0, 6, f"1,a,fail,{T0 + 1}"), (at(3700), 0, 7, f"2,a,fail,{T0 + 1}")], schema)
    _add(spark, f"{base}/1", 1, [(at(3601), 1, 7, f"1,a,success,{T0 + 1}"), (at(3603), 1, 8, f"1,a,fail,{T0 + 2}")], schema)
    run()
    for p in (0, 1):
        _add(spark, f"{base}/{p}", 2, [(far, p, 99, f"-1,a,end,{T0}")], schema)
    assert run() == {(1, 8), (0, 7)}
    assert [r.topic_offset for r in spark.read.parquet(f"{base}/rejected").collect()] == [6]


def test_a_record_sent_twice_counts_once(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    batch_jobs.order_results_publish_job(spark, lines, str(tmp_path / "topic"))
    sent = spark.read.parquet(str(tmp_path / "topic"))
    got = topics.received_once(sent.unionByName(sent.limit(50)), "create_seq")
    assert_same(got.select("create_seq", "topic", "key", "value"), duck_connection(sf0001), ORDER_RESULTS_PUBLISH_SQL)


def test_each_partition_is_read_from_its_own_offset(spark):
    session = mock.MagicMock()
    reader = session.readStream.format.return_value
    reader.option.return_value = reader
    assert len(topics.partition_streams(session, "host:1", "logins", 2, "earliest", failOnDataLoss="false")) == 2
    options = [c.args for c in reader.option.call_args_list]
    assert [json.loads(v) for k, v in options if k == "assign"] == [{"logins": [0]}, {"logins": [1]}]
    assert options.count(("startingOffsets", "earliest")) == options.count(("failOnDataLoss", "false")) == 2


def test_headers_and_options_reach_the_topic(spark):
    records = mock.MagicMock(columns=["create_seq", "topic", "key", "value", "headers"])
    writer = records.select.return_value.write.format.return_value
    writer.option.return_value = writer
    topics.publish(records, "host:1", **{"kafka.acks": "all"})
    records.select.assert_called_once_with("topic", "key", "value", "headers")
    assert [c.args for c in writer.option.call_args_list] == [("kafka.bootstrap.servers", "host:1"), ("kafka.acks", "all")]
    writer.save.assert_called_once_with()
