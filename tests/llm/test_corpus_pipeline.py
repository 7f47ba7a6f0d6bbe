"""The near-duplicate stage of the corpus pipeline on rows whose ids repeat, and all stages in a row."""

from __future__ import annotations

import os

import corpus_pipeline


def test_only_near_copies_go_when_ids_repeat(spark):
    text = " ".join(f"word{i}" for i in range(80))
    other = " ".join(f"term{i}" for i in range(80))
    rows = [(1, text, "x"), (5, text + " more", "x"), (5, other, None), (6, None, "x"), (7, "", "x"), (8, "", "x"), (9, other, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, text), (5, other), (6, ""), (7, ""), (8, "")]


def test_pipeline_packs_whole_documents_without_gaps(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert len(packed)
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        ends = pieces["offset"] + pieces["length"]
        assert pieces["offset"].tolist() == [0, *ends.tolist()[:-1]] and ends.max() <= 2048
