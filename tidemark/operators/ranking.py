"""Top-N per window and the text leaderboards built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_text


def top_n_per_window(counts: DataFrame, key: str, n: int, cnt: str = "cnt") -> DataFrame:
    """Ranks 1..n of each ``window_end`` by ``cnt`` descending, then ``key``.

    Equal counts get different ranks. The rank filter over ``row_number``
    lets Spark cut every task to its own top ``n`` per window before the
    shuffle, so only ``n`` rows per window and task cross the network.
    """
    order = Window.partitionBy("window_end").orderBy(F.col(cnt).desc(), F.col(key).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= n).select("window_end", "rank", key, cnt)


# Report layouts, item leaderboard and URL leaderboard: header, row pieces
# (before the rank, before the key, before the count) and footer.
ITEM_REPORT = {
    "header": "\n" + "=" * 27 + "\n时间:",
    "row": ("No", ":商品ID：", "浏览量："),
    "footer": "=" * 47,
}
URL_REPORT = {
    "header": "\n" + "=" * 41 + "\n时间：",
    "row": ("No", ":URL=", "流量："),
    "footer": "=" * 41 + "\n",
}
WINDOW_END_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def leaderboard(top: DataFrame, key: str, layout: dict, cnt: str = "cnt") -> DataFrame:
    """One text report per ``window_end`` from its top-N rows, in rank order.

    Each group holds at most N rows, so collecting it is bounded.
    """
    prefix, before_cnt_key, before_cnt = layout["row"]
    rows = F.array_sort(
        F.collect_list(F.struct(F.col("rank"), F.col(key).alias("k"), F.col(cnt).alias("c")))
    )
    lines = F.transform(
        F.col("_rows"),
        lambda r: F.concat(
            F.lit(prefix),
            r["rank"].cast("string"),
            F.lit(before_cnt_key),
            r["k"].cast("string"),
            F.lit(before_cnt),
            r["c"].cast("string"),
            F.lit("\n"),
        ),
    )
    grouped = top.groupBy("window_end").agg(rows.alias("_rows"))
    report = F.concat(
        F.lit(layout["header"]),
        utc_text(F.col("window_end"), WINDOW_END_FORMAT),
        F.lit("\n"),
        F.array_join(lines, ""),
        F.lit(layout["footer"]),
    )
    return grouped.select("window_end", report.alias("report"))
