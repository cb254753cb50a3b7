"""Batch jobs that read lines and write result folders.

Each ``*_job`` function takes explicit input and output paths and returns
what it wrote. The ``(spark, folder)`` functions at the end run a job over
the line tables in ``folder`` with outputs under the session's shared
folder, and read the results back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ingest as ing
from tidemark.operators import logins, orders, ranking, windows
from tidemark.plans import queries
from tidemark.session import run_dir
from tidemark.sources.tables import read_lines, read_text_lines, table_path
from tidemark.sources.topics import PLACE, fetched_once, publish, received_once, with_record_id

LOGINS_BY_USER = "logins_by_user"
ORDER_RESULTS = "order_results"


@dataclass(frozen=True)
class JobReport:
    """What a job wrote: output folders, rows written and lines rejected."""

    outputs: dict[str, str]
    rows: int
    rejected: int


def hot_items_file_job(
    spark: SparkSession, lines_path: str, output: str, quarantine: str | None = None
) -> JobReport:
    """Read a behaviour log as text and write one top-3 report per window.

    Invalid lines are dropped from the reports and written, with their
    reason, to ``quarantine`` (default: ``output`` + ``-rejected``); the
    reported count is read from that folder, so it stays exact even when a
    stage is re-run after a lost executor.
    """
    quarantine = quarantine or f"{output.rstrip('/')}-rejected"
    parsed = ing.parse_lines(read_text_lines(spark, lines_path), ing.BEHAVIOR)
    views = ing.valid_events(parsed, ing.BEHAVIOR).where(F.col("behavior") == "pv")
    top = windows.sliding_top_n(views, "item_id", 3600, 300, 3)
    reports = ranking.leaderboard(top, "item_id", ranking.ITEM_REPORT)
    reports.write.mode("overwrite").parquet(output)
    ing.rejected_lines(parsed).drop("seq").write.mode("overwrite").parquet(quarantine)
    written = spark.read.parquet(output).count()
    rejected = spark.read.parquet(quarantine).count()
    return JobReport({"reports": output, "rejected": quarantine}, written, rejected)


def route_by_status(matches: DataFrame, output: str) -> None:
    """Write payment results partitioned by status, replacing any earlier run."""
    matches.write.mode("overwrite").partitionBy("status").parquet(output)


def read_routed(spark: SparkSession, output: str) -> DataFrame:
    df = spark.read.parquet(output)
    return df.select(*orders.MATCH_COLUMNS)


def order_timeout_pattern_job(spark: SparkSession, lines: DataFrame, paid_output: str, timeout_output: str) -> JobReport:
    """Match creations with payments and write paid and timed-out results to
    two separate outputs, both from one written copy of the matches."""
    written = run_dir(spark, "payment-matches")
    route_by_status(orders.payment_match(ing.ingest(lines, ing.ORDER)), written)
    matches = read_routed(spark, written)
    for status, output in ((orders.PAID, paid_output), (orders.TIMEOUT, timeout_output)):
        matches.where(F.col("status") == status).write.mode("overwrite").parquet(output)
    total = matches.count()
    return JobReport({"paid": paid_output, "timeout": timeout_output}, total, 0)


def login_topic_replay_job(spark: SparkSession, records: DataFrame, output: str, quarantine: str) -> JobReport:
    """Write the rapid-failure warnings of all that a login topic retains.

    A user's events lie in all partitions, so they are put in the order in which the
    topic stored them. Records with invalid lines go to ``quarantine``.
    """
    parsed = ing.parse_lines(fetched_once(records), ing.LOGIN, PLACE)
    warnings = logins.rapid_failures(
        ing.valid_events(parsed, ing.LOGIN, PLACE),
        order=PLACE, position=F.unix_micros("stored_at"), ids=("topic_partition", "topic_offset"),
    )
    warnings.write.mode("overwrite").parquet(output)
    return _with_quarantine(spark, parsed, "warnings", output, quarantine)


def login_topic_rekey_job(
    spark: SparkSession, records: DataFrame, output: str, quarantine: str, servers: str | None = None
) -> JobReport:
    """Write a login topic's valid records again, keyed by user, for topic ``logins_by_user``.

    With ``servers`` they are also sent there. All records of a user pass through one
    task in the order in which they were stored, since a topic keeps the order of a
    key only if one sender writes it; the sort spills to disk.
    """
    parsed = ing.parse_lines(fetched_once(records), ing.LOGIN, PLACE)
    keyed = parsed.where(F.col("reason").isNull()).select(
        *PLACE,
        F.lit(LOGINS_BY_USER).alias("topic"),
        F.encode(F.col("user_id").cast("string"), "UTF-8").alias("key"),
        F.encode("line", "UTF-8").alias("value"),
    )
    ordered = keyed.repartition("key").sortWithinPartitions(*PLACE)
    ordered.drop("stored_at").write.mode("overwrite").parquet(output)
    if servers:
        publish(ordered, servers)
    return _with_quarantine(spark, parsed, "records", output, quarantine)


def order_results_publish_job(spark: SparkSession, lines: DataFrame, output: str, servers: str | None = None) -> JobReport:
    """Announce the payment result of every order creation on topic ``order_results``.

    Records are keyed by order and sent in the order of creation. Their headers carry
    ``create_seq``, by which ``received_once`` drops those that a repeated task sent again.
    The records are written to ``output``, and with ``servers`` also sent to the topic.
    """
    results = orders.payment_match(ing.ingest(lines, ing.ORDER))
    order_id = F.col("order_id").cast("string")
    records = results.select(
        "create_ts", "create_seq", F.lit(ORDER_RESULTS).alias("topic"), F.encode(order_id, "UTF-8").alias("key"),
        F.encode(F.concat_ws(",", order_id, "message"), "UTF-8").alias("value"),
    )
    ordered = with_record_id(records, "create_seq").repartition("key").sortWithinPartitions("create_ts", "create_seq")
    ordered.select("topic", "key", "value", "headers").write.mode("overwrite").parquet(output)
    if servers:
        publish(ordered, servers)
    return JobReport({"records": output}, spark.read.parquet(output).count(), 0)


def _with_quarantine(spark: SparkSession, parsed: DataFrame, name: str, output: str, quarantine: str) -> JobReport:
    ing.rejected_lines(parsed).write.mode("overwrite").parquet(quarantine)
    rows, rejected = (spark.read.parquet(path).count() for path in (output, quarantine))
    return JobReport({name: output, "rejected": quarantine}, rows, rejected)


def load_strict(spark: SparkSession, lines: DataFrame, layout: ing.LineLayout, target: str) -> int:
    """Load lines the all-or-nothing way: if any line is malformed, raise an
    error naming its ``seq`` and leave ``target`` untouched; otherwise write
    the typed rows. The check runs before the write, so the target is never
    opened when a line is bad."""
    parsed = ing.parse_lines(lines, layout)
    bad = parsed.where(F.col("reason").isNotNull()).select("seq", "reason").limit(1).collect()
    if bad:
        raise ValueError(f"malformed line in {layout.name} at seq {bad[0].seq}: {bad[0].reason}")
    rows = ing.valid_events(parsed, layout)
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).count()


# Runs over a folder of line tables --------------------------------------------

def order_results_routed(spark: SparkSession, folder: str) -> DataFrame:
    """Payment results written partitioned by status, read back."""
    output = run_dir(spark, "order-results")
    route_by_status(queries.order_payment_match(spark, folder), output)
    return read_routed(spark, output)


def order_timeout_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Paid and timed-out results written to two outputs, read back together."""
    base = run_dir(spark, "order-timeout-pattern")
    report = order_timeout_pattern_job(
        spark, read_lines(spark, folder, "order_lines"), f"{base}/paid", f"{base}/timeout"
    )
    paid = spark.read.parquet(report.outputs["paid"])
    late = spark.read.parquet(report.outputs["timeout"])
    return paid.unionByName(late).select(*orders.MATCH_COLUMNS)


def login_topic_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rapid-failure warnings over the folder's ``login_records``, written and read back."""
    base = run_dir(spark, "login-topic-replay")
    records = spark.read.parquet(table_path(folder, "login_records"))
    report = login_topic_replay_job(spark, records, f"{base}/warnings", f"{base}/rejected")
    return spark.read.parquet(report.outputs["warnings"])


def login_topic_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ``login_records`` keyed by user, written and read back."""
    base = run_dir(spark, "login-topic-rekey")
    records = spark.read.parquet(table_path(folder, "login_records"))
    report = login_topic_rekey_job(spark, records, f"{base}/records", f"{base}/rejected")
    return spark.read.parquet(report.outputs["records"])


def order_results_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Payment results as topic records, written and read back with each id counted once."""
    output = run_dir(spark, "order-results-topic")
    order_results_publish_job(spark, read_lines(spark, folder, "order_lines"), output)
    return received_once(spark.read.parquet(output), "create_seq").select("create_seq", "topic", "key", "value")
