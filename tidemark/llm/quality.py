"""Rejects documents by their own text and by how their source does as a whole.

Text statistics come from column expressions only. Each source's share of failed
documents is shrunk towards the share of all sources by a beta prior fitted to
them, so a small source is not judged on a few documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import settled

SPACE = " \t\n\x0b\x0c\r"
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: A source goes if its shrunken share of failures exceeds this.
MAX_FAILED_SHARE = 0.8


def _length(text: Column, without: str) -> Column:
    return F.char_length(F.translate(text, without, ""))


def _pairs(array: Column, join) -> Column:
    """``join`` of each element with the next one, which is null for the last."""
    return F.zip_with(array, F.slice(array, 2, F.greatest(F.size(array), F.lit(1))), join)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    text = F.coalesce("text", F.lit(""))
    inner = F.btrim(text, F.lit(SPACE))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    out = docs.select("*", words.alias("_words"), lines.alias("_lines"), F.char_length(text).alias("_chars"))

    twos = _pairs(F.col("_words"), lambda a, b: F.xxhash64(a, b))
    threes = F.zip_with(twos, F.slice("_words", 3, F.greatest(F.size("_words"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    threes = F.slice(threes, 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    out = out.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        _length(text, SPACE).cast("long").alias("word_chars"),
        (F.col("_chars") - _length(text, "#*$%&|<>")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        threes.alias("_threes"),
    )
    # windows sorted by hash: equal ones are neighbours, so each one's neighbours tell if it repeats
    ordered = F.array_sort(F.transform("_threes", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    out = out.withColumn("_sorted", F.when(F.size(F.array_distinct("_threes")) < F.size("_threes"), ordered))
    same = _pairs(F.col("_sorted"), lambda a, b: F.coalesce(a.x == b.x, F.lit(False)))
    out = out.withColumn("_same", same)
    either = F.zip_with("_same", F.concat(F.array(F.lit(False)), "_same"), lambda a, b: a | b)
    at = F.zip_with("_sorted", either, lambda a, repeats: F.when(repeats, a.i))
    out = out.withColumn("_at", F.array_sort(F.array_compact(at)))
    new = _pairs(F.col("_at"), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    total = F.aggregate(new, F.lit(0), lambda total, x: total + x)
    return out.select(
        *docs.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words")
    )


def source_verdicts(judged: DataFrame) -> DataFrame:
    """``source`` and ``failed_share``, shrunk by a beta prior fitted to all sources' shares.

    The prior has the mean and spread of the sources' own shares, less the spread
    that chance alone gives sources of their size.
    """
    each = judged.groupBy("source").agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed"))
    share = F.col("failed") / F.col("n")
    whole = each.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"),
        F.coalesce(F.var_samp(share), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("n")).alias("per_doc"),
    )
    prior = whole.first()  # one row, however many sources
    mean = prior["mean"] or 0.0
    chance = mean * (1 - mean)
    real = max(prior["spread"] - chance * (prior["per_doc"] or 0.0), chance / 1000, 1e-9)
    weight = max(chance / real - 1, 1.0)
    return each.select("source", ((F.col("failed") + mean * weight) / (F.col("n") + weight)).alias("failed_share"))


def judge(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``base_failed`` is true for fewer than 50 words, or if over half of the words
    lie in three-word windows that occur twice or more. ``kept`` is false for those
    and for all documents of a source whose shrunken share of failures is over
    ``MAX_FAILED_SHARE``. A null text has no words; null sources count as one
    source. Repeated rows are judged each. An empty table gives no rows.
    """
    stats = text_statistics(docs.select("doc_id", "source", "text")).drop("text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = settled(stats.withColumn("base_failed", failed), "text-statistics")
    bad = source_verdicts(stats).where(F.col("failed_share") > MAX_FAILED_SHARE)
    bad = bad.select(F.col("source").alias("_source"), F.lit(True).alias("_bad"))
    joined = stats.join(bad, F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("_bad").isNull()).alias("kept"),
    )
