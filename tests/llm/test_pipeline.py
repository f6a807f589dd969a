"""The corpus pipeline from documents to packed sequences, on invented documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(2000)]
    texts = [" ".join(rng.sample(words, 80)) + "." for _ in range(3)]
    rows = [(1, texts[0]), (2, texts[1]), (3, texts[0]), (4, None), (5, ""), (6, "too short"), (7, texts[2]), (7, texts[2])]
    docs = spark.createDataFrame([(i, t, "host", len(t or "")) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {1, 2, 7}
    for doc_id in (1, 2, 7):
        own = [p for p in pieces if p.doc_id == doc_id]
        assert sum(p.length for p in own) == own[0].doc_tokens
