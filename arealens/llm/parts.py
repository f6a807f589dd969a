"""Whole numbers that travel between tasks in packed parts instead of one row each.

Rows of two or three hashes cost more to sort and to send than to compute with. Here a task cuts its rows into
parts by hash and sends each part as one row of compressed columns. A part comes together in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from arealens.llm.counting import equal_runs


def part_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Each hash's part: its first ``bits`` bits."""
    return hashes >> np.uint64(64 - bits)


def _planes(numbers: np.ndarray) -> bytes:
    """First bytes of all numbers, then all second ones and so on; high bytes are mostly zero and compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def packed(values: np.ndarray) -> bytes:
    """Compressed unsigned 64-bit numbers: each different one once, then which of them comes when."""
    first, order = equal_runs(values)
    which = np.empty(len(values), np.int64)
    which[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(values)))
    steps = np.diff(which, prepend=0) % max(len(first), 1)
    data = _planes(np.diff(values[order[first]], prepend=np.uint64(0))) + _planes(steps.astype(np.uint32))
    return np.array([len(first), len(values)]).tobytes() + pa.compress(data, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers in ``data``."""
    kinds, size = np.frombuffer(data, np.int64, 2).tolist()
    planes = np.frombuffer(pa.decompress(data[16:], 8 * kinds + 4 * size, codec="zstd"), np.uint8)
    numbers = lambda part, kind: np.ascontiguousarray(part.reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]
    which = np.cumsum(numbers(planes[8 * kinds:], np.uint32), dtype=np.int64) % max(kinds, 1)
    return np.cumsum(numbers(planes[:8 * kinds], np.uint64), dtype=np.uint64)[which]


def in_parts(part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each ``part`` with its packed columns ``a``, ``b`` and so on, in the order given."""
    part = part.astype(np.min_scalar_type(int(part.max(initial=0))))  # short numbers are sorted faster
    order = np.argsort(part, kind="stable")
    starts = np.flatnonzero(np.diff(part[order].astype(np.int64), prepend=-1))
    cut = [pa.array([packed(rows) for rows in np.split(column[order], starts[1:])][:len(starts)], pa.binary()) for column in columns]
    return pa.RecordBatch.from_arrays([pa.array(part[order[starts]].astype(np.int32)), *cut], ["part", *"abcd"[:len(columns)]])


def whole(part: pa.Table) -> list[np.ndarray]:
    """The columns of all packed rows of a part, one after the other."""
    return [np.concatenate([unpacked(data.as_py()) for data in part[name]]) for name in part.column_names[1:]]
