"""The training-data jobs as functions of a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import alignment, decontaminate, idfile, licenses, lines, neardup, packing, quality, repeats, shards, warc
from tidemark.llm.tokens import tokenizer_file


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.packed_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the corpus's bit-packed token files."""
    docs = table(spark, folder, "documents")
    return idfile.stored_ids(spark, docs, tokenizer_file("word_bpe_49k.json"), vocabulary=49_408, end_id=1)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The record of each page in seekable web archives that store equal pages once."""
    return warc.archived_pages(spark, table(spark, folder, "pages"))


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line blocks that an earlier document has."""
    out = lines.without_repeats(table(spark, folder, "documents"))
    return out.select("doc_id", "text", "n_lines", "n_removed")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passages of the benchmark."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return neardup.near_duplicates(table(spark, folder, "documents"), size=4, percent=80)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality.judge(table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.license_notices(table(spark, folder, "documents"))


def texts_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    return repeats.without_repeated_strings(table(spark, folder, "documents"), length=200)


def document_shards(spark: SparkSession, folder: str, count: int = 16) -> DataFrame:
    """Where every document is stored among ``count`` shards, and where it would be with one more."""
    tree = shards.even_tree(count)
    stored = shards.sharded(table(spark, folder, "documents"), tree)
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        shards.shard_of(F.col("doc_id"), shards.with_shard(tree, count)).alias("grown_shard"),
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of a byte-level and a piece tokenizer fit each other in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return alignment.aligned(table(spark, folder, "documents"), *files)
