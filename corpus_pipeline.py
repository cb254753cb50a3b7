"""Turns a table of documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns a DataFrame.
All but the last return documents with the columns they came with. A null or
empty text fails the quality rules; repeated rows are treated alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, lines, neardup, packing, quality
from tidemark.llm.storage import settled
from tidemark.llm.tokens import tokenizer_file


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``found``."""
    ids = found.select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text and source rules."""
    return _without(docs, quality.judge(docs).where("not kept"))


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without line blocks of earlier ones; those with nothing else go."""
    left = lines.without_repeats(docs)
    left = left.where((F.col("n_removed") == 0) | (F.btrim("text", F.lit(quality.SPACE)) != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return _without(docs, neardup.near_duplicates(docs).where("not kept"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the folder's ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, decontaminate.contaminated(docs, benchmark))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", own_lines),
    ("near dedup", one_of_each),
    ("decontamination", free_of_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = settled(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
