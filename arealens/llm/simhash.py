"""Near-duplicate documents by SimHash with covering locality-sensitive hashing.

A covering family of bit masks guarantees that two fingerprints within the radius
agree under at least one mask. Every bit position gets a non-zero vector of
``radius + 1`` bits, and mask ``v`` holds the positions whose vector has an odd number
of bits in common with ``v``. At most ``radius`` differing positions leave some ``v``
that is orthogonal to all of them, so that mask misses every difference.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from arealens.llm.components import components
from arealens.llm.storage import stored
from arealens.session import read_table

BITS, SEED, BLOCK = 64, 42, 1 << 16
#: Most bits in which linked fingerprints differ.
RADIUS = 2


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words.

    ASCII letters are lower-cased, words are split at ASCII white space, and a bit is
    set if it is set in over half of the XXH64 values of all word shingles.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    last = max(len(words) - shingle + 1, 1)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, last, BLOCK):
        part = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), SEED) for i in range(at, min(at + BLOCK, last))]
        octets = np.array(part, "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<i8")[0])


def masks(radius: int) -> list[int]:
    """The covering family for a radius: ``2 ** (radius + 1) - 1`` masks of 64 bits."""
    n = 2 ** (radius + 1) - 1
    return [sum(1 << bit for bit in range(BITS) if ((bit % n + 1) & v).bit_count() % 2) for v in range(1, n + 1)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within two bits.

    Fingerprints that share a masked value with another one are candidates. Inside such
    a bucket they can only differ outside the mask, and two of them are within two bits
    exactly if they meet in a value at most one bit away from both. Each candidate
    therefore goes to its own value and its one-bit neighbours outside the mask, and
    those who meet are linked. A meeting has at most 64 members, however full the
    bucket, so no bucket is capped and none is compared pair by pair.
    """
    family = masks(RADIUS)
    keys = F.array(*(F.struct(F.lit(v).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
                     for v, m in enumerate(family)))
    keyed = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.mask", "k.key")
    crowded = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    free = [[0] + [_signed(1 << bit) for bit in range(BITS) if not m >> bit & 1] for m in family]
    steps = F.get(F.array(*(F.array(*(F.lit(x).cast("long") for x in f)) for f in free)), F.col("mask"))
    near = keyed.join(crowded, ["mask", "key"]).select(
        "mask", "fp", F.explode(F.transform(steps, lambda x: F.col("fp").bitwiseXOR(x))).alias("meet"))
    met = near.groupBy("mask", "meet").agg(F.min("fp").alias("b"), F.collect_set("fp").alias("all")).where(F.size("all") > 1)
    return met.select(F.explode("all").alias("a"), "b").where("a <> b").distinct()


def grouped(rows: DataFrame) -> DataFrame:
    """Near-duplicate groups of written rows ``(row, doc_id, fp)``.

    Adds ``component_id``, the smallest doc_id reachable over links, and ``first``, true
    for one row of each group: the one with the smallest doc_id, then row number.
    Copies share a fingerprint and count as one node. A group without any doc_id has a
    null ``component_id`` and still keeps one row.
    """
    own = rows.groupBy("fp").agg(F.min("doc_id").alias("least_id"))
    roots = components(links(own.select("fp")))
    of = own.join(roots, own.fp == roots.node, "left").select("fp", "least_id", F.coalesce("root", "fp").alias("root"))
    of = stored(of, "simhash-roots")
    ids = of.groupBy("root").agg(F.min("least_id").alias("component_id"))
    of = of.join(ids, "root").select("fp", "root", "component_id")
    labelled = stored(rows.join(of, "fp"), "simhash-groups")
    firsts = (labelled.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .groupBy("root").agg(F.min("row").alias("first_row")))
    return (labelled.join(firsts, "root")
            .select("row", "doc_id", "fp", "component_id", (F.col("row") == F.col("first_row")).alias("first")))


def fingerprinted(docs: DataFrame, shingle: int = 3, keep_row: bool = False) -> DataFrame:
    """Written table of ``row`` (a unique number), ``doc_id`` and ``fp``; with ``keep_row`` also the struct ``doc``."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    row = [F.struct("*").alias("doc")] if keep_row else []
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", prints("text").alias("fp"), *row), "simhash")


def without_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    Null and empty texts share the fingerprint 0 and so form one group; repeated rows
    leave one row; an empty table stays empty.
    """
    rows = fingerprinted(docs, shingle, keep_row=True)
    surplus = grouped(rows.drop("doc")).where("not first").select("row")
    return rows.join(surplus, "row", "left_anti").select("doc.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = grouped(fingerprinted(read_table(spark, data_dir, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "first")
