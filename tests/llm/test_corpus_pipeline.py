"""The stages of the corpus pipeline, one after another."""

from __future__ import annotations

import corpus_pipeline
from gridlake.llm.byte_pairs import decode


def test_each_stage_drops_what_it_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = {r.doc_id: r.text for r in docs.collect()}
    tokens = corpus_pipeline.run(spark, sf001)
    kept = {r.doc_id: bytes(r.bytes).decode() for r in decode(tokens).collect()}
    assert 0.5 * len(rows) < len(kept) < len(rows)
    assert all(rows[i] == text for i, text in kept.items())
    assert len({"".join(text.split()) for text in kept.values()}) == len(kept)
    assert all(stage(spark, docs, sf001).columns == docs.columns for _, stage in corpus_pipeline.STAGES[:-1])
