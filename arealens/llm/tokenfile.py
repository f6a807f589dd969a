"""Token ids in patched frame-of-reference blocks.

A segment holds the ids of consecutive documents as one binary value:

* header: block size, number of ids, number of blocks (three unsigned 32-bit numbers);
* index: the byte position of every block (unsigned 64-bit), so that any range of ids
  can be read without the rest;
* blocks: minimum and count of exceptions (unsigned 32-bit), bit width (one byte), the
  exceptions' places (unsigned 16-bit) and values (unsigned 32-bit), then the low bits of
  all differences from the minimum.

The width fits ``PERCENTILE`` % of a block's differences; larger ones are exceptions.
Numbers are little-endian. Spark writes the segments as rows of a Parquet table, so they
reach any store that Spark can write to, and a lost task leaves nothing behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from arealens.llm.storage import stored
from arealens.llm.tokens import encoder, in_slices, tokenizer_path
from arealens.session import read_table

BLOCK, PERCENTILE = 8192, 98
#: Token pieces that a worker remembers while it writes segments.
PIECES = 1_000_000
SEGMENTS = "part long, first_id long, n_ids long, doc_ids array<bigint>, lengths array<bigint>, segment binary"


def pack_block(values: np.ndarray) -> bytes:
    """One block of at most ``BLOCK`` unsigned 32-bit values."""
    least = values.min()
    above = values - least
    width = int(np.partition(above, k := (len(above) - 1) * PERCENTILE // 100)[k]).bit_length()
    odd = np.flatnonzero(above >> np.uint32(width)) if width < 32 else np.array([], np.int64)
    octets = above.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :(width + 7) // 8]
    bits = np.unpackbits(octets, axis=1, bitorder="little")[:, :width] if width else np.zeros((0, 0), np.uint8)
    head = np.array([least, len(odd)], "<u4").tobytes() + bytes([width])
    return head + odd.astype("<u2").tobytes() + above[odd].astype("<u4").tobytes() + np.packbits(bits, bitorder="little").tobytes()


def unpack_block(data: memoryview, count: int) -> np.ndarray:
    """The ``count`` values of a block that starts at the beginning of ``data``."""
    least, odd = (int(x) for x in np.frombuffer(data, "<u4", 2))
    width, at = data[8], 9
    places = np.frombuffer(data, "<u2", odd, at)
    patches = np.frombuffer(data, "<u4", odd, at + 2 * odd)
    out = np.zeros((count, 4), np.uint8)
    if width:
        size = (count * width + 7) // 8
        bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at + 6 * odd), count=count * width, bitorder="little")
        octets = np.packbits(bits.reshape(count, width), axis=1, bitorder="little")
        out[:, :octets.shape[1]] = octets
    values = out.view("<u4").ravel()
    values[places] = patches
    return values + np.uint32(least)


def pack(values: np.ndarray) -> bytes:
    """A segment of unsigned 32-bit values."""
    blocks = [pack_block(values[at:at + BLOCK]) for at in range(0, len(values), BLOCK)]
    head = np.array([BLOCK, len(values), len(blocks)], "<u4").tobytes()
    starts = np.cumsum([len(head) + 8 * len(blocks), *map(len, blocks[:-1])]) if blocks else []
    return head + np.array(starts, "<u8").tobytes() + b"".join(blocks)


def unpack(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Values ``start`` to ``stop`` of a segment; reads only the blocks that hold them."""
    data = memoryview(segment)
    block, total, count = (int(x) for x in np.frombuffer(data, "<u4", 3))
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.array([], "<u4")
    index, first = np.frombuffer(data, "<u8", count, 12), start // block
    parts = [unpack_block(data[int(index[b]):], min(block, total - b * block)) for b in range(first, (stop - 1) // block + 1)]
    return np.concatenate(parts)[start - first * block:stop - first * block]


def _encode(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, before, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
    longs = pa.list_(pa.int64())
    for batch in batches:
        ids, at = batch.column("doc_id").to_pylist(), 0
        for texts in in_slices(batch.column("text").to_pylist()):
            tokens = [got + end for got in encoder(path, PIECES).encode(texts)]
            lengths = [len(got) // 4 for got in tokens]
            segment = pack(np.frombuffer(b"".join(tokens), "<u4"))
            row = [[part], [before], [sum(lengths)], pa.array([ids[at:at + len(texts)]], longs), pa.array([lengths], longs), [segment]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in row[:3]] + row[3:5] + [pa.array(row[5], pa.binary())],
                ["part", "first_id", "n_ids", "doc_ids", "lengths", "segment"])
            before, at = before + sum(lengths), at + len(texts)


def segments(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Segments of all documents in ascending order of doc_id, each document closed by ``end_id``.

    ``part`` and ``first_id`` order the segments: parts follow each other, and ``first_id``
    counts the ids before a segment in its part. Null texts count as empty. Rows without a
    doc_id come first, and repeated rows are written each by itself.
    """
    path = tokenizer or tokenizer_path()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(lambda batches: _encode(batches, path, end_id), SEGMENTS)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            octets = memoryview(unpack(row["segment"]).astype("<u4").tobytes())
            stops = np.cumsum(row["lengths"])
            starts = stops - row["lengths"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["base"]), pa.array(row["lengths"], pa.int64()),
                 pa.array([octets[4 * a:4 * b].tobytes() for a, b in zip(starts, stops)], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def documents_of(table: DataFrame) -> DataFrame:
    """Read a written table of segments: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids``.

    The only global step adds up one total for each part. These totals, one for each
    task that wrote segments, are small enough to reach all readers.
    """
    totals = table.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select("part", F.coalesce(before, F.lit(0)).alias("base"))
    rows = table.join(F.broadcast(bases), "part").select((F.col("base") + F.col("first_id")).alias("base"), "doc_ids", "lengths", "segment")
    return rows.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")


def tokens_written_and_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from written segments."""
    table = stored(segments(read_table(spark, data_dir, "documents")), "tokens")
    return documents_of(table).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
