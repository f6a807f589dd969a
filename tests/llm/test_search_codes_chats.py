"""Lexical search, vector codes and chat formatting, compared with plain versions on small invented rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from arealens.llm import lexical, replytrees, vectorcodes

# Search ----------------------------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def plain_search(docs, queries, most):
    bags = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs if i is not None]
    n, length = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    out = set()
    for item, text in set(queries):
        scores = []
        for doc, bag in bags:
            score = 0
            for term in set(TERM.findall((text or "").translate(LOWER))) & set(bag):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in b for _, b in bags) + 1)))
                m = 10 + 90 * sum(bag.values()) * n // length
                score += weight * (10 ** 9 * bag[term] // (1000 * bag[term] + 8 * m))
            scores.append((-score, doc))
        out |= {(item, rank + 1, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:most]) if s < 0}
    return out


def words(rng, n):
    return " ".join(f"w{min(int(rng.expovariate(0.02)), 400)}" for _ in range(n))


@pytest.mark.parametrize("long,group", [(512, 16384), (5, 60)])
def test_search_equals_scoring_every_document(spark, monkeypatch, long, group):
    """Small neighbourhoods give many blocks; the second case also has long queries and several groups."""
    for name, value in (("BLOCK", 16), ("LONG", long), ("GROUP", group)):
        monkeypatch.setattr(lexical, name, value)
    rng = random.Random(1)
    docs = [(i, words(rng, rng.randint(1, 60))) for i in range(300)]
    docs += [(400 + i, docs[3][1]) for i in range(40)] + [(500, None), (501, ""), (502, "É-é W1/w2 ß1"), (503, words(rng, 40_000)), (None, "w1 w2")]
    queries = [(i, words(rng, rng.randint(1, 12))) for i in range(12)] + [(20, docs[3][1]), (21, None), (22, "É é"), (23, "unheard of"), (20, docs[3][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("terms", F.lit("other")).repartition(3)
    got = lexical.search(table, spark.createDataFrame(queries, "item_id long, text string"), 5).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_search(docs, queries, 5)


def test_search_of_empty_tables_is_empty(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.search(docs.limit(0), queries).count() == 0
    assert lexical.search(docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_bounds_are_never_below_a_score():
    rng = np.random.default_rng(2)
    queries = lexical.Queries([(q, [str(t).encode() for t in rng.choice(30, 6, False)]) for q in range(8)])
    weights = rng.integers(1, 100, len(queries.vocabulary))
    table = rng.integers(0, 50, (20, len(weights))) * (rng.random((20, len(weights))) < 0.3)
    import pyarrow as pa

    held = [np.flatnonzero(row).astype("<i4") for row in table]
    batch = pa.RecordBatch.from_arrays([pa.array(range(20)), pa.array([h.tobytes() for h in held]), pa.array([r[h].astype("<i4").tobytes() for r, h in zip(table, held)])],
                                       ["doc_id", "terms", "values"])
    (block,) = lexical._blocks(iter([batch]), queries)
    for q, bounds in lexical._bounds(block.column("summary")[0].as_py(), queries, weights):
        found = queries.terms[q]
        for row in table:
            assert all(bounds[row[found] > 0] >= row[found] @ weights[found])


def test_index_rows_take_little_room():
    """Long queries have large summaries, which are nearly empty for most neighbourhoods."""
    import pyarrow as pa

    queries = lexical.Queries([(q, [f"{q}-{n}".encode() for n in range(200)]) for q in range(20)])
    ids, values = np.arange(5, dtype="<i4").tobytes(), np.full(5, 9, "<i4").tobytes()
    batch = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array([ids] * 100), pa.array([values] * 100)], ["doc_id", "terms", "values"])
    (block,) = lexical._blocks(iter([batch]), queries)
    assert block.nbytes < queries.starts[-1] * 4 / 50


# Vector codes ----------------------------------------------------------------------------

def test_ball_search_equals_comparing_with_every_entry():
    rng = np.random.default_rng(3)
    for spread in (3, 40, 1000):  # small numbers give many ties
        parts, book = (rng.integers(-spread, spread, (n, 3)).astype(float) for n in (2000, 60))
        book[7] = book[5]
        codes = rng.integers(0, 60, 2000)
        best, error = vectorcodes.reassigned(parts, book, codes)
        far = ((parts[:, None] - book[None]) ** 2).sum(2)
        assert (error == far.min(1)).all() and (best == far.argmin(1)).all()


def test_codes_follow_plain_k_means(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)], i % 3) for i in range(200)]
    rows += [(300 + i, rows[0][1], None) for i in range(50)]
    odd = [(500, None, 1), (501, [1.0, None] + [0.0] * 6, 1), (502, [math.inf] * 8, 1), (503, [math.nan] * 8, 1), (504, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, codes int").repartition(3)
    got, books = vectorcodes.encoded(table, parts=2, entries=10, rounds=3)
    x = np.floor(1024 * np.array([v for _, v, _ in rows])).reshape(-1, 2, 4)
    book = x[:10].copy()
    for step in range(4):
        far = ((x[:, None] - book[None]) ** 2).sum(3)
        codes, error = far.argmin(1), far.min(1).sum(1)
        if step < 3:
            for p in range(2):
                for e in set(codes[:, p]):
                    book[e, p] = x[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    assert (books == book.swapaxes(0, 1)).all()
    assert {r["vec_id"]: (list(np.frombuffer(r["codes"], "<u2")), r["error"]) for r in got.collect()} == {
        row[0]: (list(c), e) for row, c, e in zip(rows, codes, error)}


def test_codes_of_few_or_unfit_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 4), (1, [0.5] * 4), (None, [1.0] * 4)], "vec_id long, vector array<float>")
    got, books = vectorcodes.encoded(table)
    assert books.shape == (4, 3, 1) and [r["error"] for r in got.collect()] == [0, 0, 0]
    assert vectorcodes.encoded(table.limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="one length"):
        vectorcodes.encoded(table.union(spark.createDataFrame([(5, [1.0])], table.schema)))


# Chats -----------------------------------------------------------------------------------

MESSAGES = "tree_id string, message_id long, parent_id long, role string, text string, score double, start int"


def read_back(rows):
    """Turns and learnt texts of each branch from its formatted rows."""
    out = {}
    for row in sorted(rows, key=lambda r: r["start"]):
        turns, learnt = out.setdefault((row["tree_id"], row["leaf_id"]), ([], []))
        turns += [tuple(map(replytrees.unescaped, t)) for t in replytrees.TURNS.findall(row["text"])]
        learnt += [replytrees.unescaped(row["text"][a:b]) for a, b in row["loss"]]
    return out


def test_branches_equal_walking_up_from_each_last_reply(spark):
    rng = random.Random(5)
    rows = []
    for tree in "ab":
        for i in range(120):  # made-up chat turns
            parent = rng.randrange(max(0, i - 6), i) if i > 2 else None
            rows.append((tree, i, parent, rng.choice(["user", "assistant", None]), rng.choice([f"{tree}{i}", None, "", "<|end|> <\\|x"]), rng.choice([None, rng.random()]), 0))
    circle = [("c", 1, 2, "user", "x", 1.0, 0), ("c", 2, 1, "user", "x", 1.0, 0), ("c", 3, 1, "user", "x", 1.0, 0), ("d", 1, 9, "user", "lost parent", 1.0, 0)]
    table = spark.createDataFrame(rows + rows[:9] + circle, MESSAGES)
    by_id = {(r[0], r[1]): r for r in rows + circle[3:]}
    branches = {}
    for tree, leaf in by_id.keys() - {(r[0], r[2]) for r in rows}:
        path = [by_id[tree, leaf]]
        while (tree, path[0][2]) in by_id:
            path.insert(0, by_id[tree, path[0][2]])
        branches[tree, leaf] = path
    turns = lambda path: ([(r[3] or "", r[4] or "") for r in path], [r[4] or "" for r in path if r[3] == "assistant"])
    assert read_back(replytrees.conversations(table).collect()) == {key: turns(path) for key, path in branches.items()}
    score = lambda key: (-sum(r[5] or 0 for r in branches[key]) / len(branches[key]), key[1])
    firsts = {key: (key[0], path[0][1]) for key, path in branches.items()}
    chosen = {key for first in set(firsts.values()) for key in sorted((k for k in firsts if firsts[k] == first), key=score)[:2]}
    assert set(read_back(replytrees.conversations(table, best=2).collect())) == chosen


def test_long_threads_are_cut_into_sections_and_digested_whole(spark, monkeypatch):
    import hashlib

    rows = [("t", i, i - 1, "assistant", f"made up {i} <|", None, 0) for i in range(9000)]
    written = replytrees.conversations(spark.createDataFrame(rows, MESSAGES))
    assert sorted((r["start"], r["turns"]) for r in written.collect()) == [(0, 4096), (4096, 4096), (8192, 808)]
    (got,) = replytrees.digests(written).collect()
    assert got["n_turns"] == 9000 and got["turns_sha256"] == hashlib.sha256("".join(f"{r[3]}\n{r[4]}\n" for r in rows).encode()).hexdigest()
    assert got["loss_sha256"] == hashlib.sha256("".join(r[4] for r in rows).encode()).hexdigest()
    empty = replytrees.conversations(spark.createDataFrame([], MESSAGES))
    assert replytrees.digests(empty).count() == 0


def test_escaping_is_undone_and_hides_every_mark():
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choice("<\\|te>") for _ in range(rng.randint(0, 9)))
        assert replytrees.unescaped(replytrees.escaped(text)) == text and "<|" not in replytrees.escaped(text)
