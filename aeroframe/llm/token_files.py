"""Token ids in compressed bit or byte planes, in document order.

Documents are range-partitioned by ``doc_id``; each partition becomes a shard
of chunks that hold whole documents. The ids of a chunk are cut into blocks of
fixed size. A block is transposed, so that equal positions of all its ids lie
together (the high bytes of small ids are nearly all alike), and each of these
planes is compressed with zstandard.

A token file is a folder of two Parquet tables, so any store that Spark writes
to can hold it: ``chunks`` with the planes, the documents' ids and their
numbers of tokens, and ``index`` with the first token and document of every
chunk, for finding a position without reading the planes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeroframe.llm.bpe import text_groups
from aeroframe.llm.storage import map_batches, shuffle_partitions
from aeroframe.llm.words import SHOWN_AS, WordCodes, WordSplitter

BLOCK = 1 << 16
CHUNK_TOKENS = 1 << 20
BITS, BYTES = "bit", "byte"
CHUNKS = """shard int, chunk int, start long, n_tokens long, doc_ids array<long>, counts array<long>,
    planes string, blocks array<struct<n: int, planes: array<binary>>>"""


def split_planes(ids: np.ndarray, kind: str) -> list[bytes]:
    """The 4 byte planes or 32 bit planes of unsigned 32-bit ids, lowest first."""
    rows = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if kind == BITS:
        rows = np.unpackbits(rows, axis=1, bitorder="little")
        return [np.packbits(plane).tobytes() for plane in rows.T]
    return [plane.tobytes() for plane in rows.T]


def join_planes(planes: list[bytes], n: int, kind: str) -> np.ndarray:
    """The ``n`` ids whose planes these are."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if kind == BITS:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def _library_codes(path: str) -> WordCodes:
    tokenizer = Tokenizer.from_file(path)
    tokenize = tokenizer.model.tokenize
    return WordCodes(WordSplitter(tokenizer), lambda words: [[t.id for t in tokenize(w.translate(SHOWN_AS))] for w in words])


def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, planes: str = BYTES) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order.

    ``path`` must not exist. Null and empty texts have the end id alone. Null
    ``doc_id`` values come first, rows with the same ``doc_id`` stand side by
    side, and other columns are ignored. An empty table gives an empty file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, pack = _library_codes(tokenizer_path), zstandard.ZstdCompressor(level=3)
        shard, chunk, start = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        ids: list[np.ndarray] = []
        counts: list[int] = []

        def written() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            blocks = [flat[i : i + BLOCK] for i in range(0, len(flat), BLOCK)]
            row = {
                "shard": shard, "chunk": chunk, "start": start, "n_tokens": len(flat), "doc_ids": doc_ids, "counts": counts, "planes": planes,
                "blocks": [{"n": len(b), "planes": [pack.compress(p) for p in split_planes(b, planes)]} for b in blocks],
            }
            return pa.RecordBatch.from_pylist([row], schema=to_arrow)

        for batch in batches:
            texts, at = [t or "" for t in batch.column(1).to_pylist()], 0
            names = batch.column(0).to_pylist()
            for group in text_groups(texts):
                flat, lengths = codes.encode(group)
                ends = np.cumsum(lengths)
                ids.append(np.insert(flat, ends, end_id))
                counts += (lengths + 1).tolist()
                doc_ids += names[at : at + len(group)]
                at += len(group)
                if sum(map(len, ids)) >= CHUNK_TOKENS:
                    yield written()
                    chunk, start = chunk + 1, start + sum(counts)
                    doc_ids, ids, counts = [], [], []
        if counts:
            yield written()

    spark = docs.sparkSession
    to_arrow = _arrow_schema()
    ordered = docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(docs), "doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, run, CHUNKS).write.option("compression", "none").parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks").select("shard", "chunk", "start", "n_tokens", F.col("doc_ids")[0].alias("first_doc_id"))
    index = chunks.join(F.broadcast(_shard_starts(chunks)), "shard")
    index.select("shard", "chunk", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "first_doc_id").write.parquet(f"{path}/index")


def _arrow_schema() -> pa.Schema:
    block = pa.struct([("n", pa.int32()), ("planes", pa.list_(pa.binary()))])
    return pa.schema([
        ("shard", pa.int32()), ("chunk", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int64())), ("planes", pa.string()), ("blocks", pa.list_(block)),
    ])


def _shard_starts(chunks: DataFrame) -> DataFrame:
    """The position of each shard's first token. There are as many rows as partitions were written."""
    totals = chunks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))


def _documents(chunks: DataFrame, value: Callable[[np.ndarray], object], name: str, kind: str, to_arrow: pa.DataType) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                flat = np.concatenate([join_planes([unpack.decompress(p) for p in b["planes"]], b["n"], row["planes"]) for b in row["blocks"]])
                ends = np.cumsum(row["counts"])
                starts = ends - row["counts"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts + row["start"] + row["first"], pa.int64()),
                    "n_tokens": pa.array(row["counts"], pa.int64()),
                    name: pa.array([value(flat[a:b]) for a, b in zip(starts, ends, strict=True)], to_arrow),
                })

    return map_batches(chunks.join(F.broadcast(_shard_starts(chunks.select("shard", "n_tokens"))), "shard"), run, f"doc_id long, start long, n_tokens long, {name} {kind}")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ``ids`` with the position of its first (``start``) and their number (``n_tokens``)."""
    return _documents(spark.read.schema(CHUNKS).parquet(f"{path}/chunks"), lambda ids: ids.astype(np.int32).tolist(), "ids", "array<int>", pa.list_(pa.int32()))


def token_file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_file``, with the CRC-32 of the ids (little-endian, 32 bits) in place of the ids."""
    return _documents(spark.read.schema(CHUNKS).parquet(f"{path}/chunks"), lambda ids: zlib.crc32(np.ascontiguousarray(ids)), "ids_crc32", "long", pa.int64())
