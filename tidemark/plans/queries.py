"""Named batch queries over a folder of line tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a lazy DataFrame. Only scans in arrival order first read
their input's bounds.
Defaults: 1 h windows every 5 min and the
top 3 for items, 10 min windows every 5 s and the top 5 for URLs, 2 s for
rapid failures and bursts, 10 s for failure sequences and 10 min for orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_SECOND, floor_to_step
from tidemark.operators import ingest as ing
from tidemark.operators import lateness, logins, orders, ranking, runs, windows
from tidemark.sources.tables import LINE_TABLES, read_lines
from tidemark.sources.topics import line_records

ITEM_WINDOW = (3600, 300)
ITEM_TOP_N = 3
URL_WINDOW = (600, 5)
URL_TOP_N = 5
PAGE_VIEW = "pv"
TOPIC = "hotitems"


def _parsed(spark: SparkSession, folder: str, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return ing.parse_lines(read_lines(spark, folder, table), ing.LAYOUTS[table], keep)


def _events(spark: SparkSession, folder: str, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    layout = ing.LAYOUTS[table]
    return ing.valid_events(_parsed(spark, folder, table, keep), layout, keep)


# Ingestion -----------------------------------------------------------------

def ingest_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Typed behaviour events of the valid lines."""
    return _events(spark, folder, "behavior_lines")


def ingest_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed requests of the valid access-log lines, read as UTC."""
    return _events(spark, folder, "access_lines")


def ingest_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Typed login events with quotes removed from address and type."""
    return _events(spark, folder, "login_lines")


def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order events with types kept as written."""
    return _events(spark, folder, "order_lines")


def behavior_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected behaviour lines with their reason."""
    return ing.rejected_lines(_parsed(spark, folder, "behavior_lines"))


def access_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected access-log lines with their reason."""
    return ing.rejected_lines(_parsed(spark, folder, "access_lines"))


def login_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected login lines with their reason."""
    return ing.rejected_lines(_parsed(spark, folder, "login_lines"))


def order_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected order lines with their reason."""
    return ing.rejected_lines(_parsed(spark, folder, "order_lines"))


def ingest_behavior_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Typed behaviour events; any action fails at the first malformed line."""
    return ing.ingest_or_fail(read_lines(spark, folder, "behavior_lines"), ing.BEHAVIOR)


def ingest_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, invalid and null line counts of each line table."""
    parts = [
        ing.error_summary(read_lines(spark, folder, t), ing.LAYOUTS[t]) for t in LINE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


# Items -----------------------------------------------------------------------

def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour events whose behaviour is exactly ``pv``."""
    return ingest_behavior(spark, folder).where(F.col("behavior") == PAGE_VIEW)


def item_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per item in 1 h windows sliding every 5 min."""
    return windows.sliding_counts(page_views(spark, folder), "item_id", *ITEM_WINDOW)


def item_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per item and clock hour."""
    return windows.tumbling_counts(page_views(spark, folder), "item_id", 3600)


def category_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per category in 1 h windows sliding every 5 min."""
    return windows.sliding_counts(page_views(spark, folder), "category_id", *ITEM_WINDOW)


def visitors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per clock hour: page views, visitors, and visitors never seen before."""
    hour = floor_to_step(F.col("ts"), 3600).alias("hour_start")
    each = page_views(spark, folder).groupBy("user_id", hour).agg(F.count(F.lit(1)).alias("n"))
    first = F.min("hour_start").over(Window.partitionBy("user_id"))  # at most one row per user and hour
    return each.withColumn("first", first).groupBy("hour_start").agg(
        F.sum("n").alias("page_views"),
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("first") == F.col("hour_start")).alias("new_visitors"),
    )


def item_mean_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per item and their integer mean time in epoch seconds."""
    return windows.truncated_mean_seconds(page_views(spark, folder), "item_id")


def hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 3 most viewed items of every window."""
    return windows.sliding_top_n(page_views(spark, folder), "item_id", *ITEM_WINDOW, ITEM_TOP_N)


def hot_items_report(spark: SparkSession, folder: str) -> DataFrame:
    """One text leaderboard of the top items per window."""
    return ranking.leaderboard(hot_items(spark, folder), "item_id", ranking.ITEM_REPORT)


def hot_item_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """For every item that reached the top 3: how often, how high, and when."""
    top = hot_items(spark, folder)
    return top.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("windows_in_top"),
        F.min("rank").alias("best_rank"),
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"),
        F.max("cnt").alias("max_cnt"),
    )


def hot_items_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Places of the top 3 that were wrong when their window closed, since views came later."""
    table = "behavior_lines"
    seen = lateness.with_latest_seen(ingest_behavior(spark, folder).withColumn("_table", F.lit(table)), "_table")
    missed = windows.missed_spans(
        seen.where(F.col("behavior") == PAGE_VIEW), "item_id", *ITEM_WINDOW, lateness.WATERMARK_DELAYS[table]
    )
    in_time = windows.count_spans(page_views(spark, folder), ["item_id"], *ITEM_WINDOW).unionByName(missed)
    published = windows.top_n_of_spans(in_time, "item_id", *ITEM_WINDOW, ITEM_TOP_N).select(
        "window_end", "rank", F.col("item_id").alias("published_item_id"), F.col("cnt").alias("published_cnt")
    )
    right = F.col("published_item_id").eqNullSafe(F.col("item_id")) & F.col("published_cnt").eqNullSafe(F.col("cnt"))
    return hot_items(spark, folder).join(published, ["window_end", "rank"], "left").where(~right).select(
        "window_end", "rank", "published_item_id", "published_cnt", "item_id", "cnt"
    )


def shopper_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each shopper's visits, which end after more than 30 min without an event."""
    return runs.sessions(ingest_behavior(spark, folder))


def category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: shoppers who viewed, then put into the cart, then bought something of it."""
    kind = F.col("behavior")
    events = ingest_behavior(spark, folder).where(kind.isin(PAGE_VIEW, "cart", "buy"))
    each = events.groupBy("category_id", "user_id").agg(
        F.min(F.when(kind == PAGE_VIEW, F.col("ts"))).alias("viewed"),
        F.max(F.when(kind == "cart", F.col("ts"))).alias("last_cart"),
        F.max(F.when(kind == "buy", F.col("ts"))).alias("last_buy"),
    ).where("viewed is not null")
    # only for those who may have done all three, the first cart after the view decides
    both = each.where("last_cart >= viewed and last_buy >= viewed").select("category_id", "user_id", "viewed")
    carts = events.where(kind == "cart").join(both, ["category_id", "user_id"]).where("ts >= viewed")
    first = carts.groupBy("category_id", "user_id").agg(F.min("ts").alias("first_cart"))
    return each.join(first, ["category_id", "user_id"], "left").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if(F.col("last_cart") >= F.col("viewed")).alias("carters"),
        F.count_if(F.col("last_buy") >= F.col("viewed")).alias("buyers"),
        F.count_if(F.col("last_buy") >= F.col("first_cart")).alias("cart_buyers"),
    )


# URLs ------------------------------------------------------------------------

def url_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per URL in 10 min windows sliding every 5 s."""
    return windows.sliding_counts(ingest_access_log(spark, folder), "url", *URL_WINDOW)


def hot_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 most requested URLs of every window."""
    return windows.sliding_top_n(ingest_access_log(spark, folder), "url", *URL_WINDOW, URL_TOP_N)


def hot_urls_report(spark: SparkSession, folder: str) -> DataFrame:
    """One text leaderboard of the top URLs per window."""
    return ranking.leaderboard(hot_urls(spark, folder), "url", ranking.URL_REPORT)


def approx_hot_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 URLs per window from counts within 1 % of the window's requests."""
    return windows.approx_sliding_top_n(
        ingest_access_log(spark, folder), "url", *URL_WINDOW, n=URL_TOP_N, epsilon=0.01
    ).select("window_end", "rank", "url", "cnt")


def page_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL: visits that begin and end there, and where visitors go next."""
    return runs.page_flow(ingest_access_log(spark, folder))


# Logins ----------------------------------------------------------------------

def login_rapid_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failures arriving right after a failure of the same user, under 2 s later."""
    return logins.rapid_failures(ingest_logins(spark, folder))


def login_failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of 2 or more failures within 2 s of the first, uninterrupted."""
    return logins.failure_bursts(ingest_logins(spark, folder))


def login_failure_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Failures preceded in event time by a failure under 10 s earlier."""
    return logins.failure_sequence(ingest_logins(spark, folder))


def login_failures_by_address(spark: SparkSession, folder: str) -> DataFrame:
    """Per address and 1 h window every 5 min: failures, accounts tried, and the
    most addresses that any of these accounts failed from."""
    failed = ingest_logins(spark, folder).where(F.col("event_type") == logins.FAIL)
    spans = windows.count_spans(failed, ["ip", "user_id"], *ITEM_WINDOW)
    pairs = windows.counts_of_spans(spans, ["ip", "user_id"], *ITEM_WINDOW).withColumnRenamed("cnt", "failures")
    of_account = pairs.groupBy("user_id", "window_end").agg(F.count(F.lit(1)).alias("ips"))
    return pairs.join(of_account, ["user_id", "window_end"]).groupBy("ip", "window_end").agg(
        F.sum("failures").alias("failures"),
        F.count(F.lit(1)).alias("accounts"),
        F.max("ips").alias("max_account_ips"),
    )


def login_breach_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Successful logins right after 2 or more failures, each under 10 s apart."""
    return runs.breaches(ingest_logins(spark, folder))


def breach_followup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """What an address requested in the hour after it broke into an account."""
    return runs.requests_after(login_breach_alerts(spark, folder), ingest_access_log(spark, folder))


def login_warning_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: rapid-failure warnings, failing addresses and time span."""
    events = ingest_logins(spark, folder)
    return logins.warning_summary(logins.rapid_failures(events), events)


# Orders ----------------------------------------------------------------------

def order_payment_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every creation with its first later payment, paid if under 10 min."""
    return orders.payment_match(ingest_orders(spark, folder))


def orders_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Creations paid within 10 min."""
    return order_payment_match(spark, folder).where(F.col("status") == orders.PAID)


def orders_timed_out(spark: SparkSession, folder: str) -> DataFrame:
    """Creations not paid within 10 min."""
    return order_payment_match(spark, folder).where(F.col("status") == orders.TIMEOUT)


def order_deadline_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's status 10 min after its first creation."""
    return orders.deadline_status(ingest_orders(spark, folder), 600, 0)


def order_deadline_status_grace(spark: SparkSession, folder: str) -> DataFrame:
    """Deadline status with 8 s of grace for out-of-order payments."""
    return orders.deadline_status(ingest_orders(spark, folder), 600, 8)


def order_eventually_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Whether any payment followed each order's first creation."""
    return orders.deadline_status(ingest_orders(spark, folder), 600, None)


def payment_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Payments without an order, too early, repeated or too late, for refund or review."""
    return orders.payment_exceptions(ingest_orders(spark, folder))


def order_timeout_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of creation: paid, timed out and the timeout share."""
    return orders.timeout_rate_hourly(order_payment_match(spark, folder))


# Arrival ---------------------------------------------------------------------

def _all_valid_events(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    parts = [
        _events(spark, folder, t, keep).select(F.lit(t).alias("table_name"), "seq", "ts", *keep)
        for t in LINE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines at or behind their stream's watermark (1, 1, 3 and 8 s)."""
    events = _all_valid_events(spark, folder)
    delays = F.create_map(*[x for t, d in lateness.WATERMARK_DELAYS.items() for x in (F.lit(t), F.lit(d))])
    events = events.withColumn("_delay", delays[F.col("table_name")])
    return lateness.late_rows(events, "_delay")


def source_delay_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per line table and 1 h window every 5 min: events and their arrival delays."""
    events = _all_valid_events(spark, folder, keep=("arrived_at",))
    delay = F.unix_micros("arrived_at").cast("decimal(20,0)") - F.unix_micros("ts")
    found = windows.sliding_aggregates(
        events, ["table_name"], *ITEM_WINDOW,
        {"events": (F.count(F.lit(1)), F.sum), "total": (F.sum(delay), F.sum), "most": (F.max(delay), F.max)},
    )
    total = F.col("total").cast("double") / MICROS_PER_SECOND
    return found.select(
        "table_name", "window_end", "events", total.alias("total_delay_s"),
        (total / F.col("events")).alias("mean_delay_s"), (F.col("most") / MICROS_PER_SECOND).alias("max_delay_s"),
    )


def event_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay quantiles per line table."""
    return lateness.lag_quantiles(_all_valid_events(spark, folder, keep=("arrived_at",)))


# Publishing ------------------------------------------------------------------

def behavior_lines_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records for every non-null behaviour line, unkeyed, as UTF-8."""
    return line_records(read_lines(spark, folder, "behavior_lines"), TOPIC)
