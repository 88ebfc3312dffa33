"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit in the hashes of a
text's word shingles. Two fingerprints within three bits of each other differ
in at most three of six blocks, so they agree in three whole blocks: joining on
every choice of three blocks meets all such pairs, and only those that agree in
some 32 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.ragged import as_bytes, chunks
from aeroframe.llm.storage import map_batches, saved, shuffle_partitions
from aeroframe.llm.word_repeats import spaced
from aeroframe.operators.graph import connected_components

SHINGLE = 3
MAX_BITS = 3
SEED = 42
# Fingerprints of one block choice compared in one go. Larger groups are cut into slices, and each pair of slices is a group.
SLICE = 2048
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def block_masks(max_bits: int) -> list[int]:
    """Masks of all choices of ``max_bits`` out of twice as many blocks of the 64 bits."""
    blocks = 2 * max(max_bits, 1)
    limits = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(limits[:-1], limits[1:], strict=True)]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def text_fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """The fingerprints of UTF-8 texts; those without words have zero."""
    text, starts, ends, rows = spaced(LOWER[data], offsets)
    prints = np.zeros(len(offsets) - 1, np.uint64)
    if not len(rows):
        return prints
    words = np.bincount(rows, minlength=len(prints))
    first = np.cumsum(words) - words
    number = np.arange(len(rows)) - first[rows]
    begins = np.flatnonzero((number <= words[rows] - shingle) | (number == 0))
    last = np.minimum(begins + shingle, (first + words)[rows[begins]]) - 1
    raw, digest = text.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array([digest(raw[a:b], SEED) for a, b in zip(starts[begins].tolist(), ends[last].tolist(), strict=True)], np.uint64)
    found, at = np.unique(rows[begins], return_index=True)
    set_bits = np.stack([np.add.reduceat((hashes >> np.uint64(i) & np.uint64(1)).astype(np.int64), at) for i in range(64)], axis=1)
    majority = 2 * set_bits > np.diff(np.append(at, len(begins)))[:, None]
    prints[found] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return prints


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and the fingerprint of its text as a signed 64-bit number (``print``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = as_bytes(batch.column(1))
            parts = [text_fingerprints(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], shingle) for a, b in chunks(offsets)]
            if parts:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(parts).view(np.int64))], ["doc_id", "print"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, print long")


def linked(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the first one that it is linked with, directly or through others."""
    label = np.arange(len(prints))
    pairs = []
    for a in range(0, len(prints), 256):
        x, y = np.nonzero(np.bitwise_count(prints[a : a + 256, None] ^ prints[None, :]) <= max_bits)
        pairs.append(np.stack([x + a, y])[:, x + a > y])
    x, y = np.concatenate(pairs, axis=1)
    while True:
        least = np.minimum(label[x], label[y])
        before = label.copy()
        np.minimum.at(label, x, least)
        np.minimum.at(label, y, least)
        label = label[label]
        if (label == before).all():
            return label


def links(distinct: DataFrame, max_bits: int, slice_size: int = SLICE) -> DataFrame:
    """Links (``src``, ``dst``) that connect what lies within ``max_bits``; a group of linked fingerprints has few more links than members.

    ``distinct`` has each fingerprint (``print``) once, with the document that stands for it (``first``).
    """
    masks = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m - (1 << 64) if m >> 63 else m).cast("long").alias("mask")) for i, m in enumerate(block_masks(max_bits))])
    keys = distinct.select("print", "first", F.inline(masks)).select("print", "first", "choice", F.col("print").bitwiseAND(F.col("mask")).alias("key"))
    heavy = saved(keys.groupBy("choice", "key").count().where(F.col("count") > slice_size), "heavy-blocks")
    slices = F.coalesce(F.ceil(F.col("count") / slice_size), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("slices")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    cells = (
        keys.join(heavy, ["choice", "key"], "left")
        .withColumn("slices", slices)
        .withColumn("own", own)
        .withColumn("other", other)
        .select("choice", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "first", "print")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _ended(batches):
            rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], axis=1) if batch is not None else np.zeros((0, 6), np.int64)
            rows = rows if rest is None else np.concatenate([rest, rows])
            borders = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
            limits = np.concatenate([[0], borders, [len(rows)] if batch is None else []]).astype(np.int64)
            rest = rows[limits[-1] :]
            src, dst = [], []
            for i in np.flatnonzero(np.diff(limits) > 1):
                group = rows[limits[i] : limits[i + 1]]
                label = linked(group[:, 5].view(np.uint64) if group[:, 5].flags.c_contiguous else group[:, 5].copy().view(np.uint64), max_bits)
                moved = np.flatnonzero(label != np.arange(len(label)))
                src.append(group[moved, 4])
                dst.append(group[label[moved], 4])
            if src:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"])

    order = ["choice", "key", "a", "b", "first"]
    return map_batches(cells.repartition(shuffle_partitions(distinct), "choice", "key", "a", "b").sortWithinPartitions(*order), run, "src long, dst long").distinct()


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked.

    Texts are lower-cased (A-Z), cut at ASCII white space, and hashed in
    shingles of ``shingle`` words with XXH64; a shorter text is one shingle.
    Fingerprints that differ in at most ``max_bits`` bits are linked. Returns
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest ``doc_id`` reachable over links, for every row of ``docs``.

    A null text counts as empty, and all texts without words have the
    fingerprint zero. Rows with the same ``doc_id`` count as one document. A
    row without ``doc_id`` has no ``component_id`` and links nothing. Other
    columns are ignored.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = saved(prints.where(F.col("doc_id").isNotNull()).groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = saved(links(distinct, max_bits), "fingerprint-links")
    nodes = found.select(F.col("src").alias("id")).union(found.select(F.col("dst").alias("id"))).distinct()
    groups = connected_components(nodes, found).select(F.col("id").alias("first"), F.col("label"))
    named = saved(distinct.join(groups, "first", "left").select("print", F.coalesce("label", "first").alias("group")), "fingerprint-groups")
    component = F.when(F.col("doc_id").isNotNull(), F.col("group"))
    return prints.join(named, "print", "left").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), component.alias("component_id"))
