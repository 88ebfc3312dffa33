"""Exact duplicates through an extendible hash index.

The hash of a text decides its bucket: a range of hashes that share their first
bits. All buckets start with as many bits as the size of the table asks for.
One that would hold too much is split in two by the next bit, and again, until
each bucket fits the memory of the task that owns it; only these splits are
kept in the directory. Tasks first combine the equal texts they meet, so a text that
half of all documents share travels once per task and not once per document.
The owner of a bucket chains texts with the same hash and compares their bytes. The
finished index is a table in the shared work folder, and every document looks
its group up there.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.storage import map_batches, saved, shuffle_partitions

# Bytes of different texts in one bucket. A text longer than this has a bucket of its own.
BUCKET_BYTES = 32 << 20
# Bytes of different texts that a task combines before it sends them on.
COMBINED_BYTES = 16 << 20
# A group with more than this share of all documents is looked up by broadcast; there are fewer than a thousand.
HEAVY_SHARE = 0.001

SENT = pa.schema([("bucket", pa.int64()), ("hash", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("text", pa.binary())])
INDEX = pa.schema([("bucket", pa.int64()), ("hash", pa.int64()), ("link", pa.int32()), ("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def first_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The first ``bits`` bits of unsigned 64-bit hashes."""
    return hashes >> np.uint64(64 - bits) if bits else np.zeros_like(hashes)


class Directory:
    """Which bucket a hash belongs to: all have ``bits`` bits, but those in ``splits`` were cut in two."""

    def __init__(self, bits: int):
        self.bits = bits
        # For each number of bits from ``bits`` on, the buckets that were split.
        self.splits: list[np.ndarray] = []

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """The smallest hash of each hash's bucket, as signed numbers."""
        hashes = hashes.view(np.uint64)
        found = first_bits(hashes, self.bits) << np.uint64(64 - self.bits) if self.bits else np.zeros_like(hashes)
        deeper = np.arange(len(hashes))
        for bits, split in enumerate(self.splits, self.bits):
            deeper = deeper[np.isin(first_bits(hashes[deeper], bits), split)]
            found[deeper] = first_bits(hashes[deeper], bits + 1) << np.uint64(63 - bits)
        return found.view(np.int64)


def build_directory(keys: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> Directory:
    """Split buckets until none holds more than ``bucket_bytes``, or only texts with one hash.

    ``keys`` has ``hash`` and ``size``. Equal hashes count once, as their texts are combined on the way.
    """
    texts = saved(keys.groupBy("hash").agg(F.max("size").alias("size")), "text-hashes")
    total = texts.agg(F.sum("size")).first()[0] or 0
    directory = Directory(max(0, math.ceil(math.log2(max(1, total) / bucket_bytes))))
    bits = directory.bits
    while bits < 64:
        prefix = F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")
        loads = texts.groupBy(prefix.alias("prefix")).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("hashes"))
        # Hashes are spread evenly, so only buckets with long texts are here: fewer than the total holds buckets.
        full = loads.where((F.col("bytes") > bucket_bytes) & (F.col("hashes") > 1)).select("prefix").toArrow()["prefix"].to_numpy()
        if not len(full):
            break
        directory.splits.append(full.astype(np.uint64))
        texts = texts.join(F.broadcast(texts.sparkSession.createDataFrame(pa.table({"prefix": full}))), prefix == F.col("prefix"), "left_semi")
        bits += 1
    return directory


def build_index(docs: DataFrame, directory: Directory) -> DataFrame:
    """One row per different text of ``docs`` (``doc_id``, ``hash``, ``text``): its digest, its largest ``doc_id`` and its number of rows."""

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, list] = {}
        held = 0
        for batch in batches:
            ids, hashes, texts = (c.to_pylist() for c in batch.columns)
            for doc, number, text in zip(ids, hashes, texts, strict=True):
                known = found.get(text)
                if known is None:
                    found[text] = [number, doc, 1]
                    held += len(text)
                else:
                    known[1] = _larger(known[1], doc)
                    known[2] += 1
            if held > COMBINED_BYTES:
                yield _sent(found, directory)
                found, held = {}, 0
        if found:
            yield _sent(found, directory)

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, chains = None, {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[0] != bucket:
                    if chains:
                        yield _indexed(bucket, chains)
                    bucket, chains = row[0], {}
                add_to_chain(chains.setdefault(row[1], []), row[4], row[2], row[3])
        if chains:
            yield _indexed(bucket, chains)

    sent = map_batches(docs.select("doc_id", "hash", F.col("text").cast("binary")), combined, "bucket long, hash long, keep_id long, group_size long, text binary")
    dealt = sent.repartition(shuffle_partitions(docs), "bucket").sortWithinPartitions("bucket")
    return map_batches(dealt, owned, "bucket long, hash long, link int, digest binary, keep_id long, group_size long")


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _sent(found: dict[bytes, list], directory: Directory) -> pa.RecordBatch:
    hashes, ids, copies = zip(*found.values(), strict=True)
    buckets = directory.buckets(np.array(hashes, np.int64))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((buckets, hashes, ids, copies, list(found)), SENT, strict=True)], schema=SENT)


def add_to_chain(chain: list[list], text: bytes, doc: int | None, copies: int) -> None:
    """Count ``copies`` rows of ``text`` in the chain of its hash; different texts with one hash are separate links."""
    for link in chain:
        if link[0] == text:
            link[1] = _larger(link[1], doc)
            link[2] += copies
            return
    chain.append([text, doc, copies])


def _indexed(bucket: int, chains: dict[int, list[list]]) -> pa.RecordBatch:
    rows = [(bucket, number, i, hashlib.sha256(text).digest(), doc, copies) for number, chain in chains.items() for i, (text, doc, copies) in enumerate(chain)]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), INDEX, strict=True)], schema=INDEX)


def exact_duplicates(docs: DataFrame, text: Column | str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Groups of documents with equal texts, and the one of each group that stays.

    ``text`` may be an expression, such as a lower-cased text, if differences in
    it shall not count. Returns for every row of ``docs``: ``doc_id``,
    ``keep_id`` (the largest ``doc_id`` with that text), ``group_size``, ``kept``
    and ``text_sha256`` (lowercase hexadecimal digits).

    A null text counts as empty. Rows that repeat both ``doc_id`` and text count
    in ``group_size`` each, and stay or go together. A row without ``doc_id``
    never stays while its text has one with an id; if none has, ``keep_id`` is
    null and none is kept. Whole texts are compared, and a task holds one
    bucket of them, so a text must fit its memory. Other columns are ignored.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    texts = docs.select("doc_id", text.alias("text")).withColumn("hash", F.xxhash64("text"))
    keys = saved(texts.select("doc_id", "hash", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").cast("long").alias("size")), "text-keys")
    index = saved(build_index(texts, build_directory(keys, bucket_bytes)), "text-index")
    groups = index.select("digest", "keep_id", "group_size")
    limit = keys.count() * HEAVY_SHARE
    heavy, light = groups.where(F.col("group_size") > limit), groups.where(F.col("group_size") <= limit)
    looked_up = keys.join(F.broadcast(heavy), "digest").unionByName(keys.join(F.broadcast(heavy), "digest", "left_anti").join(light, "digest"))
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    return looked_up.select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
