"""Numpy helpers for rows of unequal length kept in one flat array.

A column of texts arrives from Spark as one Arrow buffer with offsets. Working
on that buffer as a whole is far cheaper than looping over its rows; the
functions here find row limits, copy ranges and cut work into pieces whose
intermediate arrays stay small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; the arrays derived from them hold eight bytes per byte of text.
CHUNK = 1 << 18


def as_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row offsets; null rows are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: int | str, limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes of text in ``column`` each."""
    for batch in batches:
        for a, b in chunks(offsets_of(pc.binary_length(batch.column(column)).fill_null(0).to_numpy()), limit):
            yield batch.slice(a, b - a)


def chunks(offsets: np.ndarray, limit: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``limit`` bytes each; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of every range, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Row offsets of rows with these lengths."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def merge(starts: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite overlapping and touching ranges within each group; returns starts, ends and groups."""
    if not len(starts):
        return starts, ends, groups
    order = np.lexsort((starts, groups))
    starts, ends, groups = starts[order], ends[order], groups[order]
    # Shift each group past the previous one, so that one running maximum serves all groups.
    _, number = np.unique(groups, return_inverse=True)
    shift = number * (int(ends.max()) + 2)
    reach = np.maximum.accumulate(ends + shift)
    fresh = np.concatenate([[True], (starts + shift)[1:] > reach[:-1]])
    first = np.flatnonzero(fresh)
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    return starts[first], (reach - shift)[last], groups[first]
