"""Parallel vectors, and short names beside an address. All rows are made up."""

from __future__ import annotations

import random

from arealens.llm import nearest, privacy, spans


def test_parallel_vectors_tie_by_id(spark):
    rng = random.Random(1)
    base = [rng.gauss(0, 1) for _ in range(16)]
    rows = [(i, [x * (i + 1) for x in base]) for i in range(20)] + [(100 + i, [rng.gauss(0, 1) for _ in range(16)]) for i in range(200)]
    got = nearest.nearest(spark.createDataFrame(rows, "vec_id long, vector array<double>"), "vec_id in (0, 7)").orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in got] == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4] and all(abs(r["score"] - 1) < 1e-12 for r in got)


def test_short_names_and_copies(spark):
    words = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    rows = [(i, f"Bo wrote {words(i)} from bo.b@example.org") for i in range(8)] + [(10 + i, f"nobody wrote {words(i + 50)}") for i in range(300)]
    rows += [(1000 + i, rows[3][1]) for i in range(5)]  # copies of one text prove nothing more
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    texts = {r["doc_id"]: r["text"] for r in privacy.sanitised(docs).collect()}
    assert all("Bo" not in texts[i] and "<EMAIL>" in texts[i] for i in range(8)) and texts[10] == rows[8][1]
    once = privacy.different_texts(docs, lambda t: t).collect()
    assert sorted(r["text"] for r in once) == sorted({t for _, t in rows})


def test_finding_copies_needs_no_python_process(spark):
    docs = spark.createDataFrame([(i, f"text {i % 3}" if i < 6 else None) for i in range(8)], "doc_id long, text string")
    once = privacy.different_texts(docs, lambda t: t)
    assert sorted(r["text"] or "" for r in once.collect()) == ["", "text 0", "text 1", "text 2"]
    assert "Python" not in once._jdf.queryExecution().executedPlan().toString()


def test_runs_of_sentences_are_found_once(spark, monkeypatch):
    plans, stored = [], spans.stored
    monkeypatch.setattr(spans, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df, name))
    passage = "This passage has been made up for the test and is rather long. It comes back in another text, word for word. "
    docs = spark.createDataFrame([(1, passage + "One."), (2, "Two. " + passage), (3, ""), (4, None)], "doc_id long, text string")
    assert [r["doc_id"] for r in spans.repeated_spans(docs).collect()] == [2]
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1]
