"""The whole pipeline on the small test tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_every_kept_document_is_packed(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
        assert before * 0.5 < docs.count() <= before
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}
