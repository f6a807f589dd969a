"""Counting of hashed words inside tasks, before anything is shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from arealens.llm.tokens import in_slices

PENDING, MIX = 2_000_000, np.uint64(0xC2B2AE3D27D4EB4F)


def equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different 64-bit number begins in sorted order, and that order.

    Hashes are almost sorted by their high bits, with places instead of the low ones. This takes a third of argsort's time.
    """
    low = np.uint64((1 << len(values).bit_length()) - 1)
    order = (np.sort(values & ~low | np.arange(len(values), dtype=np.uint64)) & low).astype(np.int64)
    ordered = values[order]
    if (ordered[1:] < ordered[:-1]).any():
        again = np.argsort(ordered, kind="stable")
        order, ordered = order[again], ordered[again]
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(values)]), order


def counted(batches: Iterator[pa.RecordBatch], keys: Callable[[list], np.ndarray], most: int = PENDING) -> Iterator[pa.RecordBatch]:
    """Count the key rows of many texts at a time, about ``most`` rows, so that few rows leave a task."""
    def tally() -> pa.RecordBatch:
        rows = np.concatenate(pending, axis=1)
        pending.clear()
        mixed = rows[0] * MIX + rows[-1] if len(rows) > 1 else rows[0]
        first, order = equal_runs(mixed)
        first, n = order[first], np.diff(first, append=len(order))
        if len(rows) > 1:  # equal first keys side by side compress well in the shuffle
            _, order = equal_runs(rows[0][first])
            first, n = first[order], n[order]
        return pa.RecordBatch.from_arrays(
            [pa.array(row[first].view(np.int64)) for row in rows] + [pa.array(n)], ["context", "word", "n"][-len(rows) - 1:])

    pending, size = [], 0
    for batch in batches:
        for texts in in_slices(batch.column(0).to_pylist()):
            pending.append(keys(texts))
            size += pending[-1].shape[1]
            if size >= most:
                yield tally()
                size = 0
    if size:
        yield tally()
