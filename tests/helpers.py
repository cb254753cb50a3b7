"""Small DataFrame builders and brute-force versions of the detectors."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

T0 = 1_772_409_600  # an epoch-aligned hour


def logins_df(spark: SparkSession, rows):
    """rows: (seq, user_id, ip, event_type, epoch_seconds)."""
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, ip string, event_type string, s bigint")
    return df.select("seq", "user_id", "ip", "event_type", F.timestamp_seconds("s").alias("ts"))


def orders_df(spark: SparkSession, rows):
    """rows: (seq, order_id, event_type, epoch_seconds)."""
    df = spark.createDataFrame(rows, "seq bigint, order_id bigint, event_type string, s bigint")
    return df.select("seq", "order_id", "event_type", F.timestamp_seconds("s").alias("ts"))


def behavior_df(spark: SparkSession, rows):
    """rows: (seq, user_id, item_id, category_id, behavior, epoch_seconds)."""
    df = spark.createDataFrame(
        rows, "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, s bigint"
    )
    return df.select(
        "seq", "user_id", "item_id", "category_id", "behavior", F.timestamp_seconds("s").alias("ts")
    )


def seconds(df, *cols):
    """Rows of ``df`` with timestamp columns as epoch seconds, sorted."""
    out = [F.unix_seconds(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    return sorted(tuple(r) for r in df.select(out).collect())


def _by_key(rows, key_index):
    groups = {}
    for r in rows:
        groups.setdefault(r[key_index], []).append(r)
    return groups


def brute_rapid(rows, within=2):
    out = []
    for user, evs in _by_key(rows, 1).items():
        last = None
        for seq, _, _, typ, s in sorted(evs, key=lambda r: (r[0], r[4])):
            if typ == "fail":
                if last is not None and s < last + within:
                    out.append((seq, user, last, s))
                last = s
            else:
                last = None
    return sorted(out)


def brute_sequence(rows, within=10):
    out = []
    for user, evs in _by_key(rows, 1).items():
        evs = sorted(evs, key=lambda r: (r[4], r[0]))
        for prev, cur in zip(evs, evs[1:]):
            if prev[3] == "fail" and cur[3] == "fail" and cur[4] - prev[4] < within:
                out.append((cur[0], user, prev[4], cur[4]))
    return sorted(out)


def brute_bursts(rows, span=2, min_count=2):
    out = []
    for user, evs in _by_key(rows, 1).items():
        burst = None  # [first_seq, first_s, last_s, n]
        for seq, _, _, typ, s in sorted(evs, key=lambda r: (r[4], r[0])):
            if burst is not None and s > burst[1] + span:
                if burst[3] >= min_count:
                    out.append((burst[0], user, burst[1], burst[2], burst[3]))
                burst = None
            if typ == "fail":
                if burst is None:
                    burst = [seq, s, s, 1]
                else:
                    burst[2], burst[3] = s, burst[3] + 1
            else:
                burst = None
        if burst is not None and burst[3] >= min_count:
            out.append((burst[0], user, burst[1], burst[2], burst[3]))
    return sorted(out)


def brute_match(rows, within=600):
    out = []
    for order, evs in _by_key(rows, 1).items():
        evs = sorted(evs, key=lambda r: (r[3], r[0]))
        for i, (seq, _, typ, s) in enumerate(evs):
            if typ != "create":
                continue
            pay = next((e for e in evs[i + 1:] if e[2] == "pay"), None)
            if pay is not None and pay[3] < s + within:
                out.append((seq, order, s, pay[3], "paid"))
            else:
                out.append((seq, order, s, None, "timeout"))
    return sorted(out)


def brute_deadline(rows, timeout=600, grace=0):
    out = []
    for order, evs in _by_key(rows, 1).items():
        evs = sorted(evs, key=lambda r: (r[3], r[0]))
        first = next((i for i, e in enumerate(evs) if e[2] == "create"), None)
        if first is None or any(e[2] == "pay" for e in evs[:first]):
            continue
        create_s = evs[first][3]
        pay = next((e for e in evs[first + 1:] if e[2] == "pay"), None)
        if pay is not None and (grace is None or pay[3] <= create_s + timeout + grace):
            out.append((order, create_s, pay[3], "paid"))
        else:
            out.append((order, create_s, None, "timeout"))
    return sorted(out)
