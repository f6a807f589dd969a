"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree gives a vector one bit for each of its random hyperplanes, and its sorted bit
strings are a binary trie in which similar vectors share long prefixes. A search descends
to the query's leaf block in all trees at once and takes the best vectors there. Their
similarity tells how long a prefix a vector that is nearer still is sure to share: with
``t`` trees, one at angle ``a`` shares ``d`` bits in some tree with probability
``1 - (1 - (1 - a / pi) ** d) ** t``. The search then ascends in all trees together, to the
longest prefix for which this reaches the wanted recall, and scans the blocks below it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from arealens.llm.storage import stored
from arealens.session import read_table

TREES, RECALL, BLOCK, QUERIES = 16, 0.97, 2048, 256


def hashes(vectors: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """The first ``depth`` bits of every vector in every tree, as numbers of shape (vectors, trees)."""
    planes = np.random.default_rng(0).standard_normal((vectors.shape[1], 32 * trees)).reshape(-1, trees, 32)[:, :, :depth]
    bits = np.einsum("vd,dtb->vtb", vectors, planes, optimize=True) > 0
    return bits @ (1 << np.arange(depth, dtype=np.int64)[::-1])


def levels(cosines: np.ndarray, trees: int, recall: float, depth: int) -> np.ndarray:
    """Longest prefix that a vector at least this similar shares in some tree with probability ``recall``."""
    share = 1 - np.arccos(np.clip(cosines, -1, 1)) / np.pi
    needed = 1 - (1 - recall) ** (1 / trees)
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(math.log(needed) / np.minimum(np.log(share), -1e-12)), 0, depth).astype(int)


def _blocks(frames: Iterator[pd.DataFrame], trees: int, depth: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            blocks = hashes(np.stack(frame["vector"]).astype(float), trees, depth)
            for tree in range(trees):
                yield pd.DataFrame({"tree": tree, "block": blocks[:, tree], "key": frame["key"], "vector": frame["vector"]})


def _ranges(frames: Iterator[pd.DataFrame], trees: int, depth: int) -> Iterator[pd.DataFrame]:
    """The blocks of each query below its prefix of ``level`` bits, in every tree."""
    for frame in frames:
        if len(frame):
            own = hashes(np.stack(frame["vector"]).astype(float), trees, depth)
            free = depth - frame["level"].to_numpy()
            for tree in range(trees):
                low = own[:, tree] >> free << free
                yield pd.DataFrame({"tree": tree, "low": low, "high": low + (1 << free) - 1, "key": frame["key"], "vector": frame["vector"]})


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Vectors of each block in packs of about ``size``, so that full blocks are split."""
    counts = rows.groupBy("tree", "block").agg(F.count("*").alias("n"))
    pack = F.pmod(F.xxhash64("key"), F.ceil(F.col("n") / size))
    return rows.join(counts, ["tree", "block"]).groupBy("tree", "block", pack.alias("pack")).agg(
        F.collect_list(F.struct("key", "vector")).alias("rows"))


def _best(frames: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """The ``most`` nearest vectors for each query of a pair of packs, with exact cosines."""
    for frame in frames:
        for queries, rows in zip(frame["queries"], frame["rows"]):
            q, x = (np.array([r["vector"] for r in part], float) for part in (queries, rows))
            q, x = q / np.abs(q).max(1, keepdims=True), x / np.abs(x).max(1, keepdims=True)
            q, x = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (q, x))
            near, keys = q @ x.T, np.array([r["key"] for r in rows])
            top = np.argpartition(-near, most - 1, axis=1)[:, :most] if most < len(x) else np.tile(np.arange(len(x)), (len(q), 1))
            yield pd.DataFrame({"query": np.repeat([r["key"] for r in queries], top.shape[1]), "key": keys[top].ravel(),
                                "near": np.take_along_axis(near, top, 1).ravel()})


def _scanned(index: DataFrame, queries: DataFrame, trees: int, depth: int, most: int) -> DataFrame:
    """Best candidates ``(query, key, near)`` of queries ``(key, vector, level)`` over packed blocks."""
    wide = queries.mapInPandas(lambda f: _ranges(f, trees, depth), "tree int, low long, high long, key long, vector array<double>")
    each = wide.select("tree", F.explode(F.sequence("low", "high")).alias("block"), "key", "vector")
    packs = _packed(each, QUERIES).withColumnRenamed("rows", "queries").drop("pack")
    pairs = packs.join(index, ["tree", "block"]).select("queries", "rows")
    found = pairs.mapInPandas(lambda f: _best(f, most), "query long, key long, near double").distinct()
    order = Window.partitionBy("query").orderBy(F.desc("near"), "key")
    return (found.groupBy("query", "key").agg(F.max("near").alias("near"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).drop("rank"))


def cosine(x: np.ndarray, y: np.ndarray) -> float:
    """Cosine of two vectors in double precision, the same for equal vectors wherever they stand."""
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    return math.fsum(x * y) / math.sqrt(math.fsum(x * x) * math.fsum(y * y))


def nearest(vectors: DataFrame, is_query: str, most: int = 5, trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """The ``most`` nearest other vectors found for each query, by cosine.

    ``vectors`` has ``vec_id`` and ``vector`` (an array of numbers of one length), and ``is_query``
    is a condition on its rows. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller vec_id. Vectors of one direction have the
    same neighbours and are indexed once, with their smallest ids. Vectors that are null, zero or hold a null or non-finite number take
    no part, nor do rows without vec_id. Repeated rows count once.
    """
    usable = F.expr("vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x)"
                    " and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)")
    rows = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"), F.expr(is_query).alias("asks")).where(usable)
    largest = F.array_max(F.transform("vector", F.abs))
    direction = F.transform("vector", lambda x: F.round(x / F.col("largest"), 12) + 0.0)  # + 0.0: no negative zeros
    rows = stored(rows.withColumn("largest", largest).withColumn("key", F.xxhash64(direction)).drop("largest"), "vectors")
    ids = rows.select("key", "vec_id").distinct().withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))).where(F.col("n") <= most + 1).drop("n")
    points = stored(rows.groupBy("key").agg(F.min_by("vector", F.struct("vec_id", "vector")).alias("vector")), "points")
    depth = min(max(math.ceil(math.log2(max(points.count(), 1) / BLOCK)), 0), 30)
    index = points.mapInPandas(lambda f: _blocks(f, trees, depth), "tree int, block long, key long, vector array<double>")
    index = stored(_packed(index, BLOCK).drop("pack"), "forest")
    asking = rows.where("asks").select("key").distinct().join(points, "key")
    first = _scanned(index, asking.withColumn("level", F.lit(depth)), trees, depth, most + 1)
    # The query itself may be among the best, so the last one found is at most the wanted neighbour.
    worst = first.groupBy("query").agg(F.min("near").alias("near"), F.count("*").alias("n"))
    level = F.pandas_udf(lambda near: pd.Series(levels(near.to_numpy(), trees, recall, depth)), "int")
    asking = asking.join(worst, F.col("key") == F.col("query"), "left").withColumn(
        "level", level(F.when(F.col("n") > most, F.col("near")).otherwise(-1.0))).select("key", "vector", "level")
    found = _scanned(index, asking, trees, depth, most + 3)
    point = lambda name: points.select(F.col("key").alias(name), F.col("vector").alias(f"{name}_vector"))
    score = F.pandas_udf(lambda a, b: pd.Series([cosine(x, y) for x, y in zip(a, b)], dtype=float), "double")
    exact = found.join(point("query"), "query").join(point("key"), "key").select("query", "key", score("query_vector", "key_vector").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("key").alias("query")).distinct()
    return (queries.join(exact, "query").join(ids, "key").where("vec_id <> query_id")
            .select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= most))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest embeddings for every fiftieth one."""
    rows = read_table(spark, data_dir, "embeddings").withColumnRenamed("embedding", "vector")
    return nearest(rows, "vec_id % 50 = 0")
