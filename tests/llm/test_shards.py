"""Documents in shards, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.llm import queries, shards

TREE = {"north": {"a": {0: 1.0, 1: 2.0}, "b": {2: 1.0}}, "south": {"c": {3: 3.0, 4: 1.0}}}


def placed(spark, tree, n=20_000):
    return {r.id: r.shard for r in spark.range(n).select("id", shards.shard_of(F.col("id"), tree).alias("shard")).collect()}


def test_shards_fill_by_weight(spark):
    n = Counter(placed(spark, TREE).values())
    assert {k: round(8 * v / 20_000, 1) for k, v in n.items()} == pytest.approx({0: 1, 1: 2, 2: 1, 3: 3, 4: 1}, abs=0.15)


def test_a_heavier_shard_only_draws_documents_into_its_own_branches(spark):
    before = placed(spark, TREE)
    after = placed(spark, {**TREE, "north": {**TREE["north"], "b": {2: 3.0}}})
    moved = {(before[k], after[k]) for k in before if before[k] != after[k]}
    assert moved and all(b in (0, 1, 2) for _, b in moved)  # only the north gains
    assert not {(a, b) for a, b in moved if {a, b} <= {0, 1}}  # nothing moves within its other rack


def test_a_new_shard_takes_documents_only_into_itself(spark):
    tree = shards.even_tree(16)
    before = placed(spark, tree)
    for grown in (shards.with_shard(tree, 16), shards.with_shard(shards.with_shard(tree, 16), 17)):
        after = placed(spark, grown)
        new = max(after.values())
        assert {after[k] for k in before if before[k] != after[k]} == {new}
        assert 0.8 < Counter(after.values())[new] * (new + 1) / len(after) < 1.2
        before = after


def test_every_row_is_stored_once_with_gapless_slots(spark):
    rows = [(k % 90 if k % 3 else 7, f"text {k % 50}" if k % 11 else None, "x", k) for k in range(900)]
    rows += [(None, "", "x", 1), (1, "long " * 100_000, "y", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string, _n long").repartition(5)
    got = shards.sharded(docs, TREE).collect()
    assert Counter((r.doc_id, r.text, r._n) for r in got) == Counter((a, b, d) for a, b, _, d in rows)
    for shard, n in Counter(r.shard for r in got).items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert len({(r.doc_id, r.shard) for r in got}) == len({r.doc_id for r in got})


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shards.sharded(docs, TREE).collect() == []


def test_wrong_trees_are_refused(spark):
    for tree in ({}, {"a": {}}, {"a": {"b": {0: 0.0}}}):
        with pytest.raises(ValueError):
            shards.shard_of(F.lit(1), tree)


def test_sharded_documents_have_size_and_checksum(spark, odd):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = queries.document_shards(spark, odd).collect()
    assert {r.doc_id for r in rows} == set(docs) and {r.law for r in rows} == {"key"}
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    assert all(r["size"] == len((docs[r.doc_id] or "").encode()) + 1 for r in rows)
