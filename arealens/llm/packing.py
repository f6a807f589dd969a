"""Packing of documents into token sequences along a space-filling curve.

Documents become hashed vectors, a fixed random projection maps these to three
dimensions, and the Hilbert index of that point orders the documents. Neighbours on the
curve have similar texts, and each partition of the order is one gapless run of tokens
that is cut every ``length`` tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from arealens.llm.tokens import encoder, in_slices, tokenizer_path
from arealens.session import read_table

FEATURES, DIMENSIONS, DEPTH = 1024, 3, 20
#: Documents looked at for each partition, to cut the curve into even stretches.
SAMPLE = 40
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
          " sequence_length long, ids binary")


def vector(text: str | None) -> np.ndarray:
    """Unit vector of square-rooted counts of hashed byte triples."""
    octets = np.frombuffer((text or "").encode("utf-8"), np.uint8).astype(np.uint32)
    counts = np.zeros(FEATURES)
    for at in range(0, max(len(octets) - 2, 0), 1 << 20):
        b = octets[at:at + (1 << 20) + 2]
        mixed = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
        counts += np.bincount(mixed >> 22, minlength=FEATURES)
    return np.sqrt(counts / max(counts.sum(), 1))


def hilbert(points: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Position on the Hilbert curve of each row of cells in ``[0, 2 ** depth)``.

    Goes from the coarsest bit down: each level reflects and swaps axes so that the
    curve leaves one subcube where it enters the next. Gray code then turns the axes'
    bits into the order of the subcubes.
    """
    axes = [column.copy() for column in points.astype(np.int64).T]
    for level in range(depth - 1, 0, -1):
        low = (1 << level) - 1
        for axis, values in enumerate(axes):
            high = (values >> level & 1).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ values) & low)
            axes[0] = np.where(high, axes[0] ^ low, axes[0] ^ swap)
            if axis:
                axes[axis] = values ^ swap
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    flip = np.zeros_like(axes[0])
    for level in range(depth - 1, 0, -1):
        flip ^= (axes[-1] >> level & 1) * ((1 << level) - 1)
    key = np.zeros_like(axes[0])
    for level in range(depth - 1, -1, -1):
        for values in axes:
            key = key << 1 | (values ^ flip) >> level & 1
    return key


def curve_keys(texts: pd.Series) -> pd.Series:
    """Hilbert key of every text."""
    if texts.empty:
        return pd.Series([], dtype="int64")
    plane = np.random.default_rng(0).standard_normal((FEATURES, DIMENSIONS))
    flat = np.array([vector(text) for text in texts]) @ plane
    cells = np.clip((flat / 8 + 0.5) * (1 << DEPTH), 0, (1 << DEPTH) - 1)
    return pd.Series(hilbert(cells))


def curve_bounds(docs: DataFrame, parts: int) -> np.ndarray:
    """Up to ``parts - 1`` keys that cut the curve into stretches with about as much text each.

    They come from the keys of about ``SAMPLE`` documents a part, weighted by length. The sample only
    decides where a partition ends, never which documents are packed.
    """
    share = min(1.0, SAMPLE * parts / max(docs.count(), 1))
    sample = docs.select("text").sample(share, seed=0).select(
        F.pandas_udf(curve_keys, "long")("text").alias("key"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")).toPandas()
    sample = sample.sort_values("key")
    reached = (sample["size"] + 1).cumsum().to_numpy()
    if not len(reached):
        return np.array([], "int64")
    return sample["key"].to_numpy()[np.searchsorted(reached, reached[-1] * np.arange(1, parts) / parts)]


def _stretches(bounds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Partition of every key. A key that several bounds share is dealt out evenly to the partitions around them."""
    first, last = np.searchsorted(bounds, keys), np.searchsorted(bounds, keys, "right")
    return first + np.arange(len(keys)) % (last - first + 1)


def _pack(batches: Iterator[pa.RecordBatch], path: str, length: int, end_id: int, known: int) -> Iterator[pa.RecordBatch]:
    sequence, offset = TaskContext.get().partitionId() << 32, 0
    end, held = np.array([end_id], "<u4").tobytes(), []  # held: pieces of the open sequence
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "sequence_length")]
                       + [("ids", pa.binary())])
    for batch in batches:
        ids, at = batch.column("doc_id").to_pylist(), 0
        for texts in in_slices(batch.column("text").to_pylist()):
            ready = []
            for tokens in encoder(path, known).encode(texts):
                tokens, start = tokens + end, 0
                total = len(tokens) // 4
                while start < total:
                    size = min(total - start, length - offset)
                    held.append([ids[at], start, size, total, sequence, offset, length, tokens[4 * start:4 * (start + size)]])
                    start, offset = start + size, offset + size
                    if offset == length:
                        ready, held, sequence, offset = ready + held, [], sequence + 1, 0
                at += 1
            if ready:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)
    if held:
        shorter = 1 << (offset - 1).bit_length()
        rows = [[*row[:6], min(shorter, length), row[7]] for row in held]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def packed(docs: DataFrame, tokenizer: str | None = None, length: int = 1024, end_id: int = 0, known: int = 600_000) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens, similar documents side by side.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``sequence_length`` after padding, and ``ids`` as little-endian unsigned 32-bit
    integers. Every document ends with ``end_id``, so null and empty texts give one token.
    Only the last sequence of a partition is padded, to a power of two; ``spark.sql.shuffle.partitions``
    sets their number. Repeated
    rows are packed each by itself, with or without a doc_id. A worker remembers the ids of
    ``known`` words (about 200 bytes each); fewer save memory and cost time.
    """
    path = tokenizer or tokenizer_path()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = curve_bounds(docs, parts)

    def place(texts: pd.Series) -> pd.DataFrame:
        keys = curve_keys(texts)
        return pd.DataFrame({"key": keys, "part": _stretches(bounds, keys.to_numpy())})

    place = F.pandas_udf(place, "key long, part int")
    ordered = (docs.select("doc_id", "text", place("text").alias("at")).select("doc_id", "text", "at.key", "at.part")
               .repartitionById(parts, "part").sortWithinPartitions("key", "doc_id"))
    return ordered.select("doc_id", "text").mapInArrow(lambda batches: _pack(batches, path, length, end_id, known), PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its tokens."""
    pieces = packed(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length")
