from __future__ import annotations

import os
import sys

from corpus_rows import DOCUMENTS

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_hand_documents_on(spark, small_tables, monkeypatch):
    counts = []

    def watched(stage):
        def run(spark, docs, folder):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            counts.append(docs.count())
            return stage(spark, docs, folder)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    rows = corpus_pipeline.run(spark, small_tables).collect()
    assert len(counts) == 5 and counts[0] >= counts[1] >= counts[2] >= counts[3] > 0.5 * counts[0]
    assert rows and all(r.length <= 1024 and r.offset + r.length <= 1024 for r in rows)


def test_odd_documents_pass_through(spark, small_tables):
    text = "these are some plain words that make up one short text of more than twenty words so that nobody can call it too short today"
    rows = [(1, text, "en", "s", 1), (1, text, "en", "s", 1), (None, text.upper(), None, None, None), (2, None, "en", "s", 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, small_tables)
    assert docs.count() == 1
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], DOCUMENTS), small_tables).count() == 0
