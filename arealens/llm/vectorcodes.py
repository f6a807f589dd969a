"""Short codes for vectors by ball k-means.

A vector is cut into equal parts, and each part position has a codebook of entries. The
parts of one entry form a ball around it, and the triangle inequality limits the work:

* Only entries at most twice the ball's radius away can be nearer to one of its parts. They are its neighbours.
* Parts less than half as far out as the nearest neighbour are the stable core. They stay.
* The other parts lie in rings. One at distance ``d`` is compared with the neighbours at most ``2 d`` away.

Components are whole numbers, so every comparison is exact and ties go to the lower entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from arealens.llm.storage import stored
from arealens.session import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Largest component that keeps all sums of squares exact.
LARGEST = 1 << 22
#: Neighbours that the innermost ring meets; each further ring meets twice as many.
RING = 8


def squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two arrays of whole numbers held as doubles."""
    return (x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)


def reassigned(parts: np.ndarray, book: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its squared distance, starting from the entries they had."""
    own = parts - book[codes]
    best, error = codes.copy(), (own * own).sum(1)
    between = squares(book, book)
    order = np.argsort(codes, kind="stable")
    bounds = np.searchsorted(codes[order], np.arange(len(book) + 1))
    for entry in np.flatnonzero(np.diff(bounds)):
        ball = order[bounds[entry]:bounds[entry + 1]]
        near = np.argsort(between[entry], kind="stable")
        near = near[near != entry]
        met = np.searchsorted(between[entry][near], 4 * error[ball], side="right")  # 0: stable core
        inner, outer = 0, RING
        while inner < met.max():
            ring = ball[(met > inner) & (met <= outer)]
            if len(ring):
                able = np.sort(np.append(near[:outer], entry))
                far = squares(parts[ring], book[able])
                first = far.argmin(1)
                best[ring], error[ring] = able[first], far[np.arange(len(ring)), first]
            inner, outer = outer, 2 * outer
    return best, error


def _vectors(column: pa.Array) -> np.ndarray:
    octets = b"".join(column.to_pylist())
    return np.frombuffer(octets, "<i4").reshape(len(column), -1).astype(float)


def _coded(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        parts = _vectors(batch.column("vector")).reshape(len(batch), len(books), -1)
        codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), "<u2").reshape(len(batch), -1).astype(np.int64)
        got = [reassigned(parts[:, p], book, codes[:, p]) for p, book in enumerate(books)]
        codes, error = np.stack([c for c, _ in got], 1).astype("<u2"), sum(e for _, e in got)
        columns = {"codes": pa.array([row.tobytes() for row in codes], pa.binary()), "error": pa.array(error.astype(np.int64))}
        yield pa.RecordBatch.from_arrays([columns.get(name, batch.column(name)) for name in batch.schema.names], batch.schema.names)


def _sums(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Sum and number of the parts that each entry has in a task, one row per component."""
    total = None
    for batch in batches:
        if not len(batch):
            continue
        vectors = _vectors(batch.column("vector")).reshape(len(batch), parts, -1)
        codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), "<u2").reshape(len(batch), parts)
        if total is None:
            total = np.zeros((parts, 1 << 16, vectors.shape[2] + 1))
        for p in range(parts):
            n = int(codes[:, p].max()) + 1
            for at in range(vectors.shape[2]):
                total[p, :n, at] += np.bincount(codes[:, p], vectors[:, p, at], n)
            total[p, :n, -1] += np.bincount(codes[:, p], minlength=n)
    if total is not None:
        part, entry = np.nonzero(total[:, :, -1])
        rows = total[part, entry].astype(np.int64)
        place = np.tile(np.arange(rows.shape[1]), len(rows))
        columns = [np.repeat(part, rows.shape[1]), np.repeat(entry, rows.shape[1]), place, rows.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "place", "total"])


def usable(vector: Column) -> Column:
    """True for a vector with components, none of them null, infinite or not a number."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def encoded(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks, an array of shape (parts, entries, components of a part).

    ``vectors`` has ``vec_id`` and ``vector`` (an array of numbers). Each component ``x`` counts as
    ``floor(1024 * x)``. The codebooks start as the parts of the ``entries`` vectors with the
    smallest ids. Each round gives every part its nearest entry, then moves each entry to the
    rounded-down mean of its parts, and entries without parts stay. The result keeps all columns of
    ``vectors`` but the vector itself, and adds ``codes`` (unsigned 16-bit numbers) and ``error``, the squared
    distance between the vector and its entries.

    Vectors that are null or empty or hold a null or non-finite number take no part. Repeated rows each
    count. An empty table gives an empty result and codebooks without entries. Vectors of different or
    indivisible length are an error, as are components beyond +-4,096, where squares would no longer be exact.
    """
    other = [F.col(c) for c in vectors.columns if c not in ("vector", "codes", "error")]
    whole = F.transform("vector", lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
    rows = vectors.where(usable(F.col("vector"))).select(*other, whole.alias("vector"))
    rows = stored(rows, "whole-vectors")
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    sizes = rows.agg(F.min(F.size("vector")), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    if first and (sizes[0] != sizes[1] or sizes[0] % parts or sizes[2] > LARGEST):
        raise ValueError(f"vectors need one length divisible by {parts} and components up to {LARGEST // SCALE}; found lengths {sizes[0]} to {sizes[1]}")
    books = np.array([r["vector"] for r in first], float).reshape(len(first), parts, -1 if first else 0).swapaxes(0, 1)
    pack = F.pandas_udf(lambda v: v.map(lambda x: np.asarray(x, "<i4").tobytes()), "binary")
    rows = rows.select(*other, pack("vector").alias("vector"), F.lit(bytes(2 * parts)).alias("codes"), F.lit(0).cast("long").alias("error"))
    for _ in range(rounds if first else 0):
        rows = stored(rows.mapInArrow(lambda b, books=books: _coded(b, books), rows.schema), "vector-codes")
        sums = rows.mapInArrow(lambda b: _sums(b, parts), "part long, entry long, place long, total long")
        sums = sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect()  # one row per codebook component
        total = np.zeros((parts, len(first), books.shape[2] + 1), np.int64)
        for part, entry, place, value in sums:
            total[part, entry, place] = value
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books).astype(float)
    return stored(rows.mapInArrow(lambda b: _coded(b, books), rows.schema), "vector-codes").drop("vector"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, its label's total error, and the checksum of the codebooks."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    codes, books = encoded(table)
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    # Written first, the small side is known to be small and a frequent label can be split.
    labels = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digits = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.hex(F.substring("codes", 2 * i + 1, 1)))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.array_join(digits, "")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
