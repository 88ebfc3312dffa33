"""The corpus pipeline from documents to token ids, on made-up texts."""

import os
import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeroframe.llm import queries


def test_each_stage_takes_effect(spark, scratch_dir):
    rng = random.Random(5)

    def text(n):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    item, passage, copied = text(20), text(30), text(400)
    texts = {1: copied, 2: copied, 3: text(50) + " " + passage, 4: text(50) + " " + passage + " " + text(9), 5: text(60) + " " + item, 6: None, 7: "123 %%", 8: text(80)}
    docs = spark.createDataFrame([(i, t, "en", "site", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))

    found = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    encode = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER)).encode
    assert set(found) == {1, 3, 4, 8}
    assert found[3] == encode(texts[3], add_special_tokens=False).ids
    assert found[4] == encode(texts[4].replace(" " + passage, ""), add_special_tokens=False).ids


def test_short_benchmark_items_drop_no_documents(spark, scratch_dir):
    long = "which river runs through the old town of the capital"
    spark.createDataFrame([(1, "Paris"), (2, "Yes"), (3, None), (4, long)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "Yes, that is Paris."), (2, f"{long} is asked"), (3, None), (3, None)], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.without_benchmark(spark, docs, scratch_dir).orderBy("doc_id").collect()] == [1, 3, 3]


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_a_known_language_stay(spark, label):
    rows = [(1, "a plain text", label), (2, "один", label), (3, "12 %%", label), (4, "", label), (5, None, label)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()} == {1, 2}


def test_columns_named_like_the_prediction_keep_their_values(spark):
    docs = spark.createDataFrame([(1, "a plain text", "en", 7, ["x"])], "doc_id long, text string, lang string, score int, lang_pred array<string>")
    found = corpus_pipeline.known_languages(spark, docs, "")
    assert found.dtypes == docs.dtypes
    assert found.collect() == docs.collect()
    assert corpus_pipeline.known_languages(spark, docs.drop("score", "lang_pred"), "").first().lang_pred == "en"


def test_documents_in_no_certain_language_go_and_the_others_keep_theirs(spark, monkeypatch):
    # Made-up scores stand for those of a learned model.
    scores = {"a plain text": 0.99, "Avec.": 0.43}

    def predicted(docs, model):
        score = F.when(F.col("text") == "Avec.", scores["Avec."]).otherwise(scores["a plain text"])
        return docs.withColumns({"lang_pred": F.lit("en"), "score": score})

    monkeypatch.setattr(corpus_pipeline.language, "predict_languages", predicted)
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(scores)], "doc_id long, text string, lang string")
    encoded = corpus_pipeline.encoded(spark, corpus_pipeline.known_languages(spark, docs, ""), "")
    assert [(r.doc_id, r.lang_pred) for r in encoded.collect()] == [(0, "en")]
