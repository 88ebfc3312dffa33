"""Remove text that an earlier document already has, by a suffix array in parts.

Every repeated string of 50 bytes has a minimiser, and its suffixes are sorted
only there: an array with one suffix for some twenty bytes of text finds the
same repeats as one with them all. Suffixes are range-partitioned by their
leading eight bytes between splitters taken from a sample, so parts are even.
A leading token heavier than a part gets several; its windows are then dealt
by their content. Equal strings therefore always meet in one part, and no pair
is lost at a border. Each part is sorted by multikey quicksort, eight bytes at a
time, where suffixes that differ already are left alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.ragged import CHUNK, as_bytes, chunks, positions, slices
from aeroframe.llm.repeats import BUCKETS, SENT, Prefixes, Strings, covered, deal, repeated_spans, representatives, sliding_minimum, with_spans
from aeroframe.llm.storage import map_batches, shuffle_partitions

WIDTH = 50
ANCHOR = 10
TOKEN = 8
# Share of the documents whose suffixes place the splitters. It affects only how even the parts are.
SAMPLED = 0.01


def tokens(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a number that sorts like them."""
    padded = np.concatenate([data, np.zeros(TOKEN, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def anchored(data: np.ndarray, offsets: np.ndarray, width: int, splitters: np.ndarray) -> tuple[Strings, np.ndarray]:
    """The packed strings of all rows of a chunk (``docs`` are row numbers), and the part each is dealt to."""
    anchor = min(ANCHOR, width)
    rows = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - width + 1, 0))
    if not len(rows):
        return Strings(*[np.zeros(0, np.int64)] * 6, np.zeros(0, np.uint64)), np.zeros(0, np.int64)
    prefixes, view = Prefixes(data), tokens(data)
    # The low bits hold the position, so the minimum tells where the leftmost of equal minimisers is.
    low = np.uint64(0xFFFF)
    grams = prefixes.sliding(anchor) & ~low | np.arange(len(data) - anchor + 1).astype(np.uint64) & low
    at = positions(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    least = sliding_minimum(grams, width - anchor + 1)[at]
    marks = ((least & low).astype(np.int64) - at) & 0xFFFF
    fresh = np.concatenate([[True], (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])])
    first = np.flatnonzero(fresh)
    left, right = _parts(view[at[first] + marks[first]], splitters)
    if (heavy := right - left > 1).any():
        fresh |= np.repeat(heavy, np.diff(np.append(first, len(at))))
        first = np.flatnonzero(fresh)
        left, right = _parts(view[at[first] + marks[first]], splitters)
    windows, starts = np.diff(np.append(first, len(at))), at[first]
    lengths = windows + width - 1
    hashes = prefixes.of(starts, starts + lengths)
    strings = Strings(rows[first], starts - offsets[rows[first]], windows, starts, lengths, marks[first], hashes)
    spread = left + (hashes % np.maximum(right - left, 1).astype(np.uint64)).astype(np.int64)
    return strings, np.where(right - left > 1, spread, right)


def _parts(lead: np.ndarray, splitters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last part for suffixes with these leading tokens; far apart only for heavy tokens."""
    order = (lead.astype(np.uint64) >> np.uint64(1)).astype(np.int64)
    return np.searchsorted(splitters, order, "left"), np.searchsorted(splitters, order, "right")


def equal_windows(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of the windows at ``starts``, as far as it needs to tell equal ones.

    Returns the numbers of windows that have an equal one, in sorted order,
    and the number of the run of equal windows each belongs to.
    """
    view = tokens(data)
    order, run = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in range(0, width, TOKEN):
        keys = view[starts[order] + min(at, max(width - TOKEN, 0))].astype(np.uint64)
        if width < TOKEN:
            keys >>= np.uint64(8 * (TOKEN - width))
        by = np.lexsort((keys, run)) if at else np.argsort(keys)
        order, run, keys = order[by], run[by], keys[by]
        fresh = np.concatenate([[True], (run[1:] != run[:-1]) | (keys[1:] != keys[:-1])])[: len(order)]
        run = np.cumsum(fresh)
        tied = np.bincount(run, minlength=1)[run] > 1
        order, run = order[tied], run[tied]
        if not len(order):
            break
    return order, run


def _compare(width: int):
    def compare(s: Strings, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans of windows that a smaller document of the part has too."""
        first = representatives(data, s.starts, s.lengths, s.hashes)
        whole = s.docs > s.docs[first]
        rest = s.take(np.flatnonzero(~whole))
        # Suffixes whose leading bytes stand alone share no window with another string.
        view = tokens(data)
        lead = rest.starts + rest.marks
        anchor = min(ANCHOR, width)
        inside = np.maximum(lead + anchor - TOKEN, 0)
        pairs = np.stack([view[lead].astype(np.uint64), view[inside].astype(np.uint64)], axis=1) if anchor >= TOKEN else np.zeros((len(lead), 2), np.uint64)
        order = np.lexsort((pairs[:, 1], pairs[:, 0]))
        fresh = np.concatenate([[True], (pairs[order][1:] != pairs[order][:-1]).any(axis=1)])[: len(order)]
        run = np.cumsum(fresh)
        rest = rest.take(order[np.bincount(run, minlength=1)[run] > 1])
        number = np.repeat(np.arange(len(rest.docs)), rest.windows)
        step = positions(np.zeros(len(rest.docs), np.int64), rest.windows)
        at, run = equal_windows(data, rest.starts[number] + step, width)
        number, step = number[at], step[at]
        docs = rest.docs[number]
        least = np.full(int(run.max(initial=0)) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, run, docs)
        later = docs > least[run]
        starts = np.concatenate([s.items[whole], (rest.items[number] + step)[later]])
        ends = starts + np.concatenate([s.windows[whole], np.ones(int(later.sum()), np.int64)]) + width - 1
        return starts, ends, np.concatenate([s.docs[whole], docs[later]])

    return compare


def pieces(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts in chunks: first row, place of the chunk in it, bytes, and row offsets.

    A long text comes in several chunks, which overlap so that each of its windows lies in exactly one.
    """
    for a, b in chunks(offsets):
        part = data[offsets[a] : offsets[b]]
        if len(part) <= CHUNK:
            yield a, 0, part, offsets[a : b + 1] - offsets[a]
            continue
        for start in range(0, max(len(part) - width + 1, 1), CHUNK):
            piece = part[start : start + CHUNK + width - 1]
            yield a, start, piece, np.array([0, len(piece)])


def _splitters(docs: DataFrame, width: int, parts: int) -> np.ndarray:
    """Leading tokens that cut the suffixes of sampled documents into even parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = as_bytes(batch.column(0))
            for _, _, part, limits in pieces(data, offsets, width):
                s, _ = anchored(part, limits, width, np.zeros(0, np.int64))
                lead = tokens(part)[s.starts + s.marks].astype(np.uint64) >> np.uint64(1)
                yield pa.RecordBatch.from_arrays([pa.array(lead.astype(np.int64))], ["token"])

    sample = map_batches(docs.select("text").sample(SAMPLED, seed=1), run, "token long")
    shares = [i / parts for i in range(1, parts)]
    found = sample.agg(F.percentile_approx("token", shares, 20 * parts)).first()[0]
    return np.array(found or [], np.int64)


def byte_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document the byte ranges covered by ``width`` bytes that also start in a smaller document.

    Returns ``doc_id`` and ``spans`` (each ``start << 32 | end``); a document may have several rows.
    """
    splitters = _splitters(docs, width, BUCKETS * shuffle_partitions(docs))

    def strings(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[Strings, np.ndarray, np.ndarray]]:
        for row, start, part, limits in pieces(data, offsets, width):
            found, parts = anchored(part, limits, width, splitters)
            found.items = found.items + start
            yield row, part, found, parts

    return repeated_spans(deal(docs, strings, width), _compare(width))


def remove_repeats(docs: DataFrame, width: int = WIDTH, *, digest: bool = False) -> DataFrame:
    """Take out every byte covered by a ``width``-byte string that also starts in a document with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes and never across documents. Returns
    ``docs`` with the shorter ``text``; a character that a border cuts stays
    out, and ``n_chars``, where ``docs`` has it, follows the text. With
    ``digest`` the result is instead ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` and ``kept_sha256`` of the remaining bytes.

    A null text stays null and counts as empty. A row without ``doc_id`` stays
    as it is and removes nothing. Rows with the same ``doc_id`` count as one
    document: they do not remove text from each other, and what goes from one
    goes at the same place from the other. Other columns are left alone. Long
    texts are searched in parts.
    """
    names = ["doc_id"] if digest else ["doc_id", "row"]
    # Other columns travel as one, so their names cannot clash with those used here.
    rest = [c for c in docs.columns if c != "text"]
    texts = docs.select("doc_id", "text", *([] if digest else [F.struct(*rest).alias("row")]))

    def kept(data: bytes, spans: list[list[int]] | None) -> tuple[bytes, np.ndarray, np.ndarray]:
        starts, ends = covered(spans, len(data))
        limits = [0, *np.stack([starts, ends], axis=1).ravel().tolist(), len(data)]
        return b"".join(data[a:b] for a, b in zip(limits[::2], limits[1::2], strict=True)), starts, ends

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in slices(batches, "packed", SENT // 4):
            rows = zip(batch.column("packed"), batch.column("spans").to_pylist(), strict=True)
            found = ((data := unpack.decompress(p.as_py()), *kept(data, spans)) for p, spans in rows)
            if digest:
                numbers = [(len(d), int((e - s).sum()), len(s), hashlib.sha256(k).hexdigest()) for d, k, s, e in found]
                columns = [pa.array(c, t) for c, t in zip(zip(*numbers, strict=True), [*[pa.int64()] * 3, pa.string()], strict=True)] if numbers else []
                if columns:
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
                continue
            texts = [k.decode(errors="ignore") for _, k, _, _ in found]
            text = pa.array(texts, pa.string(), mask=batch.column("no_text").to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), text], [*names, "text"])

    joined = with_spans(texts, byte_spans(docs, width))
    if digest:
        return map_batches(joined, run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    clean = map_batches(joined, run, texts.select(*names, "text").schema).select("row.*", "text").select(*docs.columns)
    return clean.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)) if "n_chars" in rest else clean
