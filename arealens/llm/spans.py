"""Removal of passages that occur elsewhere, by hashing sliding runs of sentences.

Every run of several consecutive sentences is hashed. Where a hash occurs in several
places, all but the first place are cut: the document with the smallest doc_id keeps
the passage, and inside one document its first occurrence stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from arealens.llm.storage import stored
from arealens.session import read_table

SENTENCE_END = re.compile(r"""(?<=[.!?])["')\]]*\s+|\n\s*""")
SPANS = "array<struct<hash:bigint,start:int,stop:int,again:boolean>>"


def sentences(text: str) -> list[tuple[int, int, list[str]]]:
    """``(start, stop, words)`` of every sentence with a word; words are lower-cased.

    A sentence ends after ``.``, ``!`` or ``?`` and white space, or at a line end, and
    holds the white space that follows it.
    """
    stops = [m.end() for m in SENTENCE_END.finditer(text)]
    cuts = list(dict.fromkeys([0, *stops, len(text)]))
    found = ((a, b, text[a:b].lower().split()) for a, b in zip(cuts, cuts[1:]))
    return [s for s in found if s[2]]


def runs(text: str | None, least: int = 2, least_words: int = 20, long_words: int = 50) -> Iterator[tuple[int, int, int]]:
    """``(hash, start, stop)`` of the shortest runs that begin or end at each sentence.

    A run has ``least`` sentences and ``least_words`` words, or ``long_words`` words, so that
    very short sentences don't match by chance and a passage of a few long sentences is
    found too. Looking from both ends covers a repeated passage up to its first and last sentence.
    """
    found = sentences(text or "")
    digests = [xxhash.xxh3_128_digest(" ".join(words)) for _, _, words in found]
    total = [0, *accumulate(len(words) for _, _, words in found)]

    def enough(first: int, end: int) -> bool:
        words = total[end] - total[first]
        return words >= long_words or end - first >= least and words >= least_words

    pairs, first = set(), 0
    for end in range(1, len(found) + 1):
        while enough(first + 1, end):
            first += 1
        if enough(first, end):
            pairs.add((first, end))
    end = 0
    for first in range(len(found)):
        while end < len(found) and not enough(first, end):
            end += 1
        if enough(first, end):
            pairs.add((first, end))
    for first, end in sorted(pairs):
        yield xxhash.xxh3_64_intdigest(b"".join(digests[first:end])) - (1 << 63), found[first][0], found[end - 1][1]


def _spans(texts: pd.Series) -> pd.Series:
    out = []
    for text in texts:
        seen, row = set(), []
        for h, start, stop in runs(text):
            row.append((h, start, stop, h in seen))
            seen.add(h)
        out.append(row)
    return pd.Series(out, dtype=object)


def without(text: str | None, cuts) -> str | None:
    """``text`` without the characters of the ranges ``(start, stop)``."""
    if text is None or cuts is None:
        return text
    kept, at = [], 0
    for start, stop in sorted((c["start"], c["stop"]) for c in cuts):
        kept.append(text[at:max(start, at)])
        at = max(at, stop)
    return "".join(kept) + text[at:]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Ranges to cut: ``doc_id``, ``text_hash`` and ``cuts``, an array of ``(start, stop)``.

    Runs that come back within a document are cut there. The others are counted by
    hash over all documents, combined before the shuffle, and joined with the few
    hashes that belong to several documents.
    """
    find = F.pandas_udf(_spans, SPANS)
    key = ["doc_id", "text_hash"]
    found = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), find("text").alias("s"))
    # Texts without runs go when the runs are exploded. A filter before that would make Spark look for all runs twice.
    found = stored(found, "spans").select(*key, F.explode("s").alias("s")).select(*key, "s.*")
    found = found.withColumn("rank", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    single = found.where("not again")
    shared = single.groupBy("hash").agg(F.min("rank").alias("owner"), F.max("rank").alias("last")).where("last > owner")
    away = single.join(shared, "hash").where("rank > owner")
    cuts = found.where("again").select(*key, "start", "stop").union(away.select(*key, "start", "stop"))
    return cuts.groupBy(*key).agg(F.collect_set(F.struct("start", "stop")).alias("cuts"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages cut out of ``text``.

    Adds nothing and drops no row: a document that is a full copy keeps its row with an
    empty text. Null texts stay null. Rows that repeat one doc_id count as one document
    and are cut alike. Rows without a doc_id come last in order and never claim a
    passage from each other.
    """
    return _cut(docs).select("doc.*")


def _cut(docs: DataFrame) -> DataFrame:
    cut = F.pandas_udf(lambda texts, cuts: pd.Series([without(t, c) for t, c in zip(texts, cuts)], dtype=object), "string")
    cuts = repeated_spans(docs).select(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"), "cuts")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))
    rows = rows.join(cuts, F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_hash") == F.col("cut_hash")), "left")
    return rows.select(F.col("doc").withField("text", cut("doc.text", "cuts")).alias("doc"),
                       F.coalesce(F.size("cuts"), F.lit(0)).alias("n_spans"), F.length("doc.text").alias("length"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after the cuts, the repeated spans found and the characters cut."""
    out = _cut(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc.doc_id", "doc.text", F.greatest("n_spans", F.lit(0)).alias("n_spans"),
                      (F.col("length") - F.length("doc.text")).alias("n_cut"))
