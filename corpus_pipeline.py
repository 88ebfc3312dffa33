"""Prepare the ``documents`` table for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before it left, and
the folder with the other tables. ``run`` writes what each stage returns as a
Parquet table in the shared work folder, so a lost executor or a failed stage
does not repeat the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.llm import bpe, byte_repeats, decontaminate, language, queries, simhash
from aeroframe.llm.storage import saved


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language, those without text or without a letter, and those in no certain one.

    A language is certain if the score of its prediction is over one half. Where
    there are no labels to learn languages from, the score is 0 and all texts with a letter stay.

    Adds the columns ``lang_pred`` and ``score`` of the prediction; where the
    documents have a column of that name, theirs stays instead.
    """
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    # Other columns travel as one, so their names cannot clash with those of the prediction.
    row = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    predicted = language.predict_languages(written.select("text", row), language.learn_languages(docs)).where("score = 0 OR score > 0.5")
    taken = {c.lower() for c in docs.columns}
    added = [c for c in ("lang_pred", "score") if c not in taken]
    return predicted.select("row.*", "text", *added).select(*docs.columns, *added)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs)
    dropped = saved(groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct(), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has."""
    return byte_repeats.remove_repeats(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left, with its language, by which training can mix them."""
    return bpe.encode_documents(docs, queries.tokenizer_file(queries.WORD_TOKENIZER), with_ids=True, keep=["lang_pred"])


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("tokens", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder`` and return the encoded documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
