"""Find strings that also occur in an earlier document, for texts of any number and any repetition.

A window is a run of fixed length, of words or of bytes. Neighbouring windows
that share a minimiser (the piece within the window whose hash is smallest)
travel together as one packed string to the bucket their minimiser names, so
equal windows of any two documents meet, at a few copies of the text in all
instead of one per window. Equal strings of one batch are combined before the
shuffle: only those of the smallest document travel, the others are known to be
repeats. A passage that a third of all documents share thus reaches its bucket
once per batch.

This module has the parts common to both window kinds: hashes, exact grouping
of equal strings, and the way of strings to buckets and of spans to documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.ragged import as_bytes, merge, offsets_of, positions, slices
from aeroframe.llm.storage import map_batches, shuffle_partitions

MULTIPLIER = 0x9E3779B97F4A7C15
DEALT = "bucket int, docs binary, items binary, windows binary, lengths binary, marks binary, text binary"
SPANS = "doc_id long, spans array<long>"
# Buckets per shuffle partition: several small ones even out the sizes of partitions.
BUCKETS = 8
COMPARED = 1 << 19
# Bytes of text whose strings are combined and sent at once.
SENT = 1 << 22


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Prefixes:
    """Polynomial hashes (modulo 2**64) of any range of a sequence of numbers."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values) + 1, MULTIPLIER, np.uint64)
        powers[0] = 1
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1], out=self.sums[1:])
        powers[1:] = pow(MULTIPLIER, -1, 1 << 64)
        self.inverse = np.cumprod(powers)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def sliding(self, width: int) -> np.ndarray:
        """The hashes of every range of this width."""
        return mix((self.sums[width:] - self.sums[:-width]) * self.inverse[: len(self.sums) - width])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        values = np.minimum(values[:-step], values[step:])
        reached += step
    return values


def _equal(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the strings ``a`` and ``b`` (numbers of ranges in ``data``) are equal, pair by pair."""
    same = lengths[a] == lengths[b]
    at = np.flatnonzero(same & (lengths[a] > 0))
    ends = np.cumsum(lengths[a[at]])
    first = 0
    while first < len(at):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + COMPARED, "right")))
        x, y = a[at[first:last]], b[at[first:last]]
        differs = data[positions(starts[x], lengths[x])] != data[positions(starts[y], lengths[y])]
        same[at[first:last]] = ~np.logical_or.reduceat(differs, offsets_of(lengths[x])[:-1])
        first = last
    return same


def representatives(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For every string the number of the first one equal to it.

    Strings are sorted by hash and compared byte by byte with the first of
    their run; runs in which hashes collide are grouped by the bytes alone.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    order = np.argsort(hashes)
    ordered = hashes[order]
    runs = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    first = np.empty(len(hashes), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(order, runs), np.diff(np.append(runs, len(hashes))))
    other = np.flatnonzero(first != np.arange(len(first)))
    wrong = other[~_equal(data, starts, lengths, other, first[other])]
    if len(wrong):
        seen: dict[bytes, int] = {}
        for i in np.flatnonzero(np.isin(hashes, hashes[wrong])).tolist():
            first[i] = seen.setdefault(data[starts[i] : starts[i] + lengths[i]].tobytes(), i)
    return first


@dataclass
class Strings:
    """Packed strings, each with the windows of one stretch of a document.

    ``docs`` are document ids and ``items`` positions of the first window in
    its document; ``windows`` counts the windows, and ``marks`` has the place
    of the minimiser in the string. The strings are ranges of ``data``.
    """

    docs: np.ndarray
    items: np.ndarray
    windows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    marks: np.ndarray
    hashes: np.ndarray

    def take(self, which: np.ndarray) -> Strings:
        return Strings(*(getattr(self, f.name)[which] for f in fields(self)))


def joined(parts: list[Strings]) -> Strings:
    return Strings(*(np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(Strings)))


def _pack(values: np.ndarray, pack: zstandard.ZstdCompressor) -> bytes:
    """Compress 64-bit numbers as byte planes of their differences."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return pack.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes())


def _unpack(data: bytes, unpack: zstandard.ZstdDecompressor) -> np.ndarray:
    planes = np.frombuffer(unpack.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def _rows(strings: Strings, buckets: np.ndarray, data: np.ndarray, width: int) -> Iterator[tuple]:
    """What a batch sends, a row for each bucket. Repeats found within the batch travel as finished spans, without text."""
    pack = zstandard.ZstdCompressor(level=3)
    first = representatives(data, strings.starts, strings.lengths, strings.hashes)
    repeats = strings.docs > strings.docs[first]
    found = strings.take(np.flatnonzero(repeats))
    starts, ends, docs = merge(found.items, found.items + found.windows + (width - 1), found.docs)
    if len(docs):
        yield int(docs[0]) & 0x3FFFFFFF, _pack(docs, pack), _pack(starts, pack), None, _pack(ends - starts, pack), None, None
    strings, buckets = strings.take(np.flatnonzero(~repeats)), buckets[~repeats]
    order = np.argsort(buckets, kind="stable")
    limits = np.flatnonzero(np.diff(buckets[order], prepend=-1, append=-1))
    for a, b in zip(limits[:-1], limits[1:], strict=True):
        s = strings.take(order[a:b])
        text = pack.compress(data[positions(s.starts, s.lengths)].tobytes())
        yield int(buckets[order[a]]), *(_pack(x, pack) for x in (s.docs, s.items, s.windows, s.lengths, s.marks)), text


def deal(docs: DataFrame, strings_of: Callable, width: int) -> DataFrame:
    """Pack the windows of every text and address them to buckets.

    ``strings_of(data, offsets)`` gives for each chunk of rows the number of its
    first row, the bytes its strings lie in, the strings, and their buckets.
    Rows without ``doc_id`` have no part in this.
    """
    kinds = [pa.int32(), *[pa.binary()] * 6]
    names = [column.split()[0] for column in DEALT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, SENT):
            order = np.argsort(batch.column(0).to_numpy(zero_copy_only=False), kind="stable")
            ids = batch.column(0).to_numpy(zero_copy_only=False)[order]
            data, offsets = as_bytes(batch.column(1).take(pa.array(order)))
            parts, buckets, texts, size = [], [], [], 0
            for row, text, strings, dealt in strings_of(data, offsets):
                strings.docs, strings.starts = ids[row + strings.docs], strings.starts + size
                parts.append(strings)
                buckets.append(dealt)
                texts.append(text)
                size += len(text)
            rows = list(_rows(joined(parts), np.concatenate(buckets), np.concatenate(texts), width))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return map_batches(docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text"), run, DEALT)


def _spans(starts: np.ndarray, ends: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """A row for each document with its merged spans, each as ``start << 32 | end``."""
    starts, ends, docs = merge(starts, ends, docs)
    at = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]])) if len(docs) else np.zeros(0, np.int64)
    lists = pa.ListArray.from_arrays(np.append(at, len(docs)).astype(np.int32), starts << 32 | ends)
    return pa.RecordBatch.from_arrays([pa.array(docs[at], pa.int64()), lists], ["doc_id", "spans"])


def repeated_spans(dealt: DataFrame, compare: Callable[[Strings, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """Bring each bucket together and return the spans that ``compare`` finds in it, and those already found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        bucket, rows = None, []

        def compared() -> pa.RecordBatch:
            docs, items, windows, lengths, marks = (np.concatenate(x) for x in list(zip(*rows, strict=True))[:5])
            data = np.frombuffer(b"".join(r[5] for r in rows), np.uint8)
            starts = np.cumsum(lengths) - lengths
            order = np.argsort(docs, kind="stable")
            hashes = Prefixes(data).of(starts, starts + lengths)
            return _spans(*compare(Strings(docs, items, windows, starts, lengths, marks, hashes).take(order), data))

        for batch in batches:
            for row in batch.to_pylist():
                docs, items, lengths = (_unpack(row[c], unpack) for c in ("docs", "items", "lengths"))
                if row["text"] is None:
                    yield _spans(items, items + lengths, docs)
                    continue
                if rows and row["bucket"] != bucket:
                    yield compared()
                    rows = []
                bucket = row["bucket"]
                rows.append((docs, items, _unpack(row["windows"], unpack), lengths, _unpack(row["marks"], unpack), unpack.decompress(row["text"])))
        if rows:
            yield compared()

    return map_batches(dealt.repartition(shuffle_partitions(dealt), "bucket").sortWithinPartitions("bucket"), run, SPANS)


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Documents with the compressed bytes of their text (``packed``) and the lists of their repeated ``spans``."""
    names = [c for c in docs.columns if c != "text"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3, write_checksum=False)
        for batch in slices(batches, len(names), SENT):
            texts = [pack.compress((t or "").encode()) for t in batch.column(len(names)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary()), batch.column(len(names)).is_null()], [*names, "packed", "no_text"])

    schema = docs.select(*names, F.lit(b"").alias("packed"), F.lit(True).alias("no_text")).schema
    texts = map_batches(docs.select(*names, "text"), packed, schema)
    return texts.join(spans.groupBy("doc_id").agg(F.collect_list("spans").alias("spans")), "doc_id", "left")


def covered(spans: list[list[int]] | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The merged spans of one document as starts and ends within its size."""
    flat = np.array([s for part in spans or () for s in part], np.int64)
    starts, ends, _ = merge(flat >> 32, flat & 0xFFFFFFFF, np.zeros(len(flat), np.int64))
    keep = starts < size
    return starts[keep], np.minimum(ends[keep], size)
