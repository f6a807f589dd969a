"""Ranked search for the words of given texts, with per-term geometric blocking.

The index cuts every term's posting list into blocks of similar documents. A document's
similarity key holds one bit for each of some random hyperplanes, and documents sorted by it
lie in neighbourhoods of about ``BLOCK``. A block is the part of a posting list that falls into one
neighbourhood. Its summary is the largest value of each term that any of its documents has, so the
score of a query against the summary is never below that of a document in the block.

A search first scores the most promising neighbourhood of each query. The last score of this
first ranking is a lower bound, and then exactly those blocks are skipped whose summary stays below
it. No document that belongs into the result can be lost.

The index holds the terms and pairs of terms that the queries ask for. All others would add
nothing to a score. Queries are taken in groups of bounded size, each with an index of its own.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from arealens.llm.storage import stored
from arealens.session import read_table

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z are lower-cased.
LETTERS = bytes(c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else 32 for c in range(256))
BLOCK, PLANES = 1024, 24
#: Most terms that the queries of one group ask for, and most terms of a query whose blocks have summaries of their own.
GROUP, LONG = 16_384, 512


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode().translate(LETTERS).split()


class Queries:
    """The distinct terms of some queries, and where the summaries hold what each query needs."""

    def __init__(self, queries: list[tuple]):
        self.items = [item for item, _ in queries]
        self.vocabulary = {term: n for n, term in enumerate(sorted({term for _, found in queries for term in found}))}
        self.terms = [np.array(sorted(self.vocabulary[t] for t in found), np.int64) for _, found in queries]
        # Terms that some query asks for together with each term; a long query uses the whole neighbourhood's maxima instead.
        beside = [set() for _ in self.vocabulary]
        for found in self.terms:
            if len(found) <= LONG:
                for term in found.tolist():
                    beside[term].update(found.tolist())
        self.beside = [np.array(sorted(b), np.int64) for b in beside]
        self.starts = np.cumsum([len(self.vocabulary), *map(len, self.beside)])
        self.places = [np.stack([self.starts[t] + np.searchsorted(self.beside[t], found) for t in found])
                       if len(found) <= LONG else found[None] for found in self.terms]


def _occurrences(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Length of each document and how often it holds the vocabulary's terms."""
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            found = terms(text.as_py())
            ids, counts = np.unique(np.array([n for n in map(vocabulary.get, found) if n is not None], "<i4"), return_counts=True)
            rows.append((doc, len(found), ids.tobytes(), counts.astype("<i4").tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                                         ["doc_id", "n", "terms", "counts"])


def _frequencies(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size, np.int64)
    for batch in batches:
        total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<i4"), minlength=size)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])


def _valued(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, length: int) -> Iterator[pa.RecordBatch]:
    """The value of each term in each document before its weight, and the document's similarity key."""
    planes = np.random.default_rng(0).standard_normal((len(weights), PLANES)) * weights[:, None]
    powers = 1 << np.arange(PLANES, dtype=np.int64)
    for batch in batches:
        values, keys = [], []
        for n, found, counts in zip(*(batch.column(c).to_pylist() for c in ("n", "terms", "counts"))):
            found, counts = np.frombuffer(found, "<i4"), np.frombuffer(counts, "<i4").astype(np.int64)
            values.append((1_000_000_000 * counts // (1000 * counts + 8 * (10 + 90 * n * documents // length))).astype("<i4"))
            keys.append(int(powers[values[-1] @ planes[found] > 0].sum()))
        columns = [batch.column("doc_id"), pa.array(keys, pa.int64()), batch.column("terms"), pa.array([v.tobytes() for v in values], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "terms", "values"])


def _table(row: dict, size: int) -> np.ndarray:
    """Documents by terms, as an array of the values."""
    table = np.zeros((len(row["lengths"]), size), np.int32)
    table[np.repeat(np.arange(len(table)), row["lengths"]), np.frombuffer(row["terms"], "<i4")] = np.frombuffer(row["values"], "<i4")
    return table


def _blocks(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    """One row for each neighbourhood: its documents, and the summaries of its blocks.

    Most of a summary is zero. The arrays are compressed, so that tasks can read many rows at once in little memory.
    """
    names = ["doc_ids", "lengths", "terms", "values", "summary"]
    types = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            found, values = (part.column(c).to_pylist() for c in ("terms", "values"))
            row = {"doc_ids": part.column("doc_id").to_pylist(), "lengths": [len(f) // 4 for f in found], "terms": b"".join(found), "values": b"".join(values)}
            table = _table(row, len(queries.vocabulary))
            summary = np.zeros(queries.starts[-1], "<i4")
            summary[:table.shape[1]] = table.max(0)
            for term in np.flatnonzero(summary[:table.shape[1]]):
                if len(beside := queries.beside[term]):
                    holding = np.flatnonzero(table[:, term])
                    summary[queries.starts[term]:queries.starts[term + 1]] = table[np.ix_(holding, beside)].max(0)
            row |= {name: zlib.compress(v, 1) for name, v in (("terms", row["terms"]), ("values", row["values"]), ("summary", summary))}
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names)


def _bounds(summary: bytes, queries: Queries, weights: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each query the best score that a document of each of its terms' blocks can have."""
    summary = np.frombuffer(zlib.decompress(summary), "<i4")
    for q, (found, places) in enumerate(zip(queries.terms, queries.places)):
        bounds = summary[places] @ weights[found]
        yield q, np.where(summary[found] > 0, bounds, 0)


def _promising(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The neighbourhood with the highest bound for each query, among those of a task."""
    best = {}
    for batch in batches:
        for hood, summary in zip(batch.column("hood").to_pylist(), batch.column("summary").to_pylist()):
            for q, bounds in _bounds(summary, queries, weights):
                best[q] = max(best.get(q, (0, 0)), (int(bounds.max(initial=0)), hood))
    columns = [list(best), [b for b, _ in best.values()], [h for _, h in best.values()]]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "bound", "hood"])


def _scored(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, least: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """The best documents for each query in every neighbourhood, out of the blocks whose bound reaches ``least``."""
    least = least.copy()
    for batch in batches:
        for at in range(len(batch)):
            (row,), table, found = batch.slice(at, 1).to_pylist(), None, []
            for q, bounds in _bounds(row["summary"], queries, weights):
                lists = queries.terms[q][bounds >= max(least[q], 1)]
                if not len(lists):
                    continue
                if table is None:
                    row |= {name: zlib.decompress(row[name]) for name in ("terms", "values")}
                    table, ids = _table(row, len(queries.vocabulary)), np.array(row["doc_ids"])
                able = np.flatnonzero(table[:, lists].any(1))
                scores = table[np.ix_(able, queries.terms[q])] @ weights[queries.terms[q]]
                top = np.lexsort((ids[able], -scores))[:most]
                top = top[scores[top] >= max(least[q], 1)]
                if len(top) == most:
                    least[q] = scores[top[-1]]
                found += [(q, int(ids[able[i]]), int(scores[i])) for i in top]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["query", "doc_id", "score"])


def _searched(docs: DataFrame, queries: Queries, most: int) -> DataFrame:
    """The best documents ``(query, rank, doc_id, score)`` for one group of queries."""
    held = docs.mapInArrow(lambda b: _occurrences(b, queries.vocabulary), "doc_id long, n long, terms binary, counts binary")
    held = stored(held, "occurrences")
    documents, length = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(queries.vocabulary), np.int64)
    counts = held.select("terms").mapInArrow(lambda b: _frequencies(b, len(df)), "term long, df long").groupBy("term").agg(F.sum("df"))
    for term, n in counts.collect():  # one row for each term of the queries
        df[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in df], np.int64)
    valued = held.where(F.length("terms") > 0).mapInArrow(lambda b: _valued(b, weights, documents, length), "doc_id long, key long, terms binary, values binary")
    # Copies share a key, so the id takes part in the order and splits them over tasks.
    ordered = valued.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    index = ordered.mapInArrow(lambda b: _blocks(b, queries), "doc_ids array<bigint>, lengths array<bigint>, terms binary, values binary, summary binary")
    index = stored(index.withColumn("hood", F.monotonically_increasing_id()), "lexical-index")

    best = index.select("hood", "summary").mapInArrow(lambda b: _promising(b, queries, weights), "query long, bound long, hood long")
    first = [r[0] for r in best.groupBy("query").agg(F.max_by("hood", "bound").alias("hood")).select("hood").distinct().collect()]
    result, least = "query long, doc_id long, score long", np.zeros(len(queries.items), np.int64)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = lambda rows, least: (rows.mapInArrow(lambda b: _scored(b, queries, weights, least, most), result)
                                  .withColumn("rank", rank).where(F.col("rank") <= most))
    for query, score in ranked(index.where(F.col("hood").isin(first)), least).where(F.col("rank") == most).select("query", "score").collect():
        least[query] = score
    return ranked(index, least)


def search(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents for each query: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. With ``N`` documents that hold a term, ``L`` terms
    in all of them and ``df`` documents with a term, its weight is ``floor(1000 ln((2 N + 2) / (2 df + 1)))``. A document
    of ``n`` terms, ``tf`` of them this one, scores ``weight * (10^9 tf div (1000 tf + 8 m))`` with ``m = 10 + 90 n N div L``.
    Each term of a query counts once. Ties go to the smaller doc_id, and scores of 0 are left out.

    Null texts hold no terms. Documents without a doc_id take no part. Repeated documents are
    documents of their own, and repeated queries count once. Empty tables give an empty result.
    """
    found = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(set(terms(t)))), "array<binary>")
    asked = stored(queries.select("item_id", found("text").alias("terms")).distinct().where(F.size("terms") > 0), "queries")
    groups = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // GROUP)
    docs, out = docs.where("doc_id is not null").select("doc_id", "text"), None
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(groups)) == group).collect()
        if not rows:
            continue
        group = Queries([(r["item_id"], [bytes(t) for t in r["terms"]]) for r in rows])
        ids = docs.sparkSession.createDataFrame(list(enumerate(group.items)), f"query long, item_id {dict(queries.dtypes)['item_id']}")
        one = _searched(docs, group, most).join(ids, "query").select("item_id", "rank", "doc_id", "score")
        out = one if out is None else out.union(one)
    if out is None:
        return asked.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the text of each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
