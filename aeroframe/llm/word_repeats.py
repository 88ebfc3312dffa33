"""Remove passages of words that an earlier document already has.

A window is 13 consecutive words. Windows next to each other mostly share a
minimiser, the three words among them with the smallest hash; they travel as
one string (a super-k-mer) to the bucket of that minimiser, where sorting
brings equal windows together and their words are compared.

A minimiser that is too frequent for one bucket, such as one in a line that many
sites repeat, is known from a sample of the documents. Its windows are dealt
one by one, by their whole content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.ragged import as_bytes, chunks, positions
from aeroframe.llm.repeats import BUCKETS, Prefixes, Strings, covered, deal, repeated_spans, representatives, sliding_minimum, with_spans
from aeroframe.llm.storage import map_batches, saved, shuffle_partitions

WIDTH = 13
GRAM = 3
BLANK = 32
# Share of the documents in which frequent minimisers are counted. It affects only how even the buckets are.
SAMPLED = 0.01
IS_WORD = np.ones(256, bool)
IS_WORD[[BLANK, *range(9, 14)]] = False


def spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all rows with one space after each: the text, the words' starts and ends in it, and their rows."""
    inside = IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    begins[borders] = inside[borders]
    place = np.cumsum(inside) + np.cumsum(begins) - 2
    size = int(place[-1]) + 2 if len(place) else 0
    text = np.full(size, BLANK, np.uint8)
    text[place[inside]] = data[inside]
    at = np.flatnonzero(begins)
    starts = place[at]
    ends = np.append(starts[1:], size) - 1
    return text, starts, ends, np.searchsorted(offsets, at, "right") - 1


def packed_windows(data: np.ndarray, offsets: np.ndarray, width: int, frequent: np.ndarray, parts: int) -> tuple[np.ndarray, Strings, np.ndarray, np.ndarray]:
    """The spaced text of a chunk, its packed strings, their buckets and their minimisers."""
    text, starts, ends, rows = spaced(data, offsets)
    gram = min(GRAM, width)
    whole = np.flatnonzero(rows[width - 1 :] == rows[: len(rows) - width + 1]) if len(rows) >= width else np.zeros(0, np.int64)
    if not len(whole):
        none = np.zeros(0, np.int64)
        return text, Strings(*[none] * 6, none.astype(np.uint64)), none, none.astype(np.uint64)
    prefixes = Prefixes(text)
    grams = prefixes.of(starts[: len(starts) - gram + 1], ends[gram - 1 :])
    least = sliding_minimum(grams, width - gram + 1)[whole]
    heavy = np.isin(least, frequent)
    fresh = np.concatenate([[True], (least[1:] != least[:-1]) | (whole[1:] != whole[:-1] + 1)]) | heavy
    first = np.flatnonzero(fresh)
    windows, at = np.diff(np.append(first, len(whole))), whole[first]
    begin, end = starts[at], ends[at + windows + width - 2]
    hashes = prefixes.of(begin, end)
    number = at - np.searchsorted(rows, rows[at])
    strings = Strings(rows[at], number, windows, begin, end - begin, np.zeros(len(at), np.int64), hashes)
    return text, strings, (np.where(heavy[first], hashes, least[first]) % np.uint64(parts)).astype(np.int64), least[first]


def _compare(width: int):
    def compare(s: Strings, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans of windows that a smaller document of the bucket has too."""
        begins = data != BLANK
        begins[1:] &= data[:-1] == BLANK
        begins[s.starts] = True
        words = np.flatnonzero(begins)
        ends = np.append(words[1:], len(data))
        ends[data[ends - 1] == BLANK] -= 1
        number = np.repeat(np.arange(len(s.docs)), s.windows)
        step = positions(np.zeros(len(s.docs), np.int64), s.windows)
        at = np.searchsorted(words, s.starts)[number] + step
        begin, end = words[at], ends[at + width - 1]
        first = representatives(data, begin, end - begin, Prefixes(data).of(begin, end))
        docs = s.docs[number]
        later = docs > docs[first]
        starts = (s.items[number] + step)[later]
        return starts, starts + width, docs[later]

    return compare


def _frequent(docs: DataFrame, width: int, parts: int) -> np.ndarray:
    """Minimisers of more than one bucket's share of the strings in sampled documents; fewer than ``parts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = as_bytes(batch.column(0))
            for a, b in chunks(offsets):
                least = packed_windows(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], width, np.zeros(0, np.uint64), parts)[3]
                yield pa.RecordBatch.from_arrays([pa.array(least.view(np.int64))], ["least"])

    counts = saved(map_batches(docs.select("text").sample(SAMPLED, seed=1), run, "least long").groupBy("least").count(), "minimisers")
    total = counts.agg(F.sum("count")).first()[0] or 0
    found = counts.where((F.col("count") > 1) & (F.col("count") * parts > total)).select("least").collect()
    return np.sort(np.array([r[0] for r in found], np.int64).view(np.uint64))


def word_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document the words covered by windows that also start in a smaller document.

    Returns ``doc_id`` and ``spans`` of word numbers (each ``start << 32 | end``); a document may have several rows.
    """
    parts = BUCKETS * shuffle_partitions(docs)
    frequent = _frequent(docs, width, parts)

    def strings(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, Strings, np.ndarray]]:
        for a, b in chunks(offsets):
            yield a, *packed_windows(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], width, frequent, parts)[:3]

    return repeated_spans(deal(docs, strings, width), _compare(width))


def remove_repeated_words(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Take out every word covered by ``width`` consecutive words that also start in a document with a smaller ``doc_id``.

    Words are runs of anything but ASCII white space, taken as they are.
    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the remaining
    words joined by one space) and ``kept_sha256`` of its UTF-8 bytes.

    A null text has no words. A row without ``doc_id`` keeps all its words and
    removes none elsewhere. Rows with the same ``doc_id`` count as one document:
    they do not remove words from each other, and what goes from one goes at
    the same place from the other. Other columns are ignored. A text takes
    about thirty times its own size in memory while it is read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            total, removed, kept = [], [], []
            for packed, spans in zip(batch.column("packed"), batch.column("spans").to_pylist(), strict=True):
                words = unpack.decompress(packed.as_py()).split()
                starts, ends = covered(spans, len(words))
                total.append(len(words))
                removed.append(int((ends - starts).sum()))
                for a, b in zip(starts[::-1].tolist(), ends[::-1].tolist(), strict=True):
                    del words[a:b]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(total, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            })

    schema = "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string"
    return map_batches(with_spans(docs.select("doc_id", "text"), word_spans(docs, width)), run, schema)
