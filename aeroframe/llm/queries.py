"""The operators of this package applied to the tables of a folder.

Every function takes a session and a folder that holds the tables as
``<name>.parquet``. Tokenizer files come from ``tokenizers``, by default the
folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.llm import bpe, byte_repeats, decontaminate, exact_duplicates, hard_negatives, language, merkle, quality, simhash, token_counts, token_files, top_k, word_repeats
from aeroframe.session import job_folder, work_root

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
# Ends every document of a token file.
END_ID = 2


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and the decoded text of every document."""
    return bpe.encode_documents(_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER, tokenizers))


def token_file_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to a token file in the shared work folder; return what reading it back gives."""
    path = job_folder(work_root(spark), "token-file")
    token_files.write_token_file(_table(spark, folder, "documents"), path, tokenizer_file(WORD_TOKENIZER, tokenizers), END_ID)
    return token_files.token_file_checksums(spark, path)


def line_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every line of every document, as parts of the whole text's encoding."""
    return token_counts.section_token_counts(_table(spark, folder, "documents"), tokenizer_file(BYTE_RANKS, tokenizers))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that a smaller document has."""
    return byte_repeats.remove_repeats(_table(spark, folder, "documents"), digest=True)


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 13-word passages that a smaller document has."""
    return word_repeats.remove_repeated_words(_table(spark, folder, "documents")).drop("kept")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by integer inner product."""
    return top_k.exact_top_k(whole_vectors(_table(spark, folder, "embeddings")).select("vec_id", "vector"), F.col("vec_id") % 50 == 0, 5)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """Add ``vector``, the components in whole 256ths, rounded down; vectors with a null or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(finite).withColumn("vector", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them (``held_out`` marks the others)."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.learn_languages(documents.where(~held_out))
    return language.predict_languages(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, with its source as host and the source's language editions as paths."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    return quality.score_quality(documents, _table(spark, folder, "labels"))


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts; the one with the largest id stays."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest and proof in a Merkle tree by language, and a trial of the proofs.

    For the trial, one in seven documents has its ``n_chars`` raised by one
    (a null stays): ``verified`` tells whether the digest still leads to the root.
    """
    documents = _table(spark, folder, "documents")
    raised = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaf, tried = (merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text")) for n in (F.col("n_chars"), raised))
    manifest = merkle.merkle_manifest(documents.withColumn("tried", tried), leaf, F.col("lang"), F.col("doc_id"), ["doc_id", "tried"])
    result = manifest.select("doc_id", "leaf", F.col("group_root").alias("subroot"), "root", merkle.proof_digest(F.col("path")).alias("proof_sha256"), merkle.folded_root(F.col("tried"), F.col("path")).alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. One row in seven gets the next label first, so that some labels are wrong, as in real data."""
    vectors = whole_vectors(_table(spark, folder, "embeddings"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.select("vec_id", label.alias("label"), "vector"), F.col("vec_id") % 100 == 0)
