"""Exact duplicates against a plain grouping by text."""

import hashlib
import random

import numpy as np
import pytest

from aeroframe.llm.exact_duplicates import Directory, add_to_chain, build_directory, exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string, group_size string, digest string"


def _rows(seed: int, n: int = 300) -> list[tuple]:
    """Made-up texts: a third are one text, others come in pairs, differ by a space, are null, empty or long."""
    rng = random.Random(seed)
    texts = [None, "", " ", "a", "a ", "A", "é", "long " * 20_000, "long " * 20_000]
    texts += ["the same"] * (n // 3) + [f"text {rng.randrange(n)}" for _ in range(n // 2)]
    return [(i, t, "x", None, "y") for i, t in enumerate(rng.sample(texts, len(texts)))]


@pytest.mark.parametrize("bucket_bytes", [1 << 25, 100])
def test_groups_equal_those_of_a_plain_grouping(spark, bucket_bytes):
    rows = _rows(1)
    groups: dict[str, list[int]] = {}
    for doc, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc)
    expected = {(d, max(groups[t or ""]), len(groups[t or ""]), d == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for d, t, *_ in rows}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = exact_duplicates(docs, bucket_bytes=bucket_bytes)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_rows_without_id_repeated_rows_and_an_empty_table(spark):
    rows = [(None, "a"), (2, "a"), (2, "a"), (None, "b"), (3, "B")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r)[:4] for r in exact_duplicates(docs).collect()]
    assert sorted(found, key=repr) == sorted([(None, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True), (None, None, 1, False), (3, 3, 1, True)], key=repr)
    assert {(r.doc_id, r.keep_id) for r in exact_duplicates(docs, docs.text.substr(2, 9)).collect()} == {(None, 3), (2, 3), (3, 3)}
    assert exact_duplicates(docs.limit(0)).collect() == []


def test_texts_with_one_hash_are_told_apart():
    chain: list = []
    for text, doc, copies in [(b"a", 1, 1), (b"b", 5, 2), (b"a", 3, 4), (b"b", None, 1)]:
        add_to_chain(chain, text, doc, copies)
    assert chain == [[b"a", 3, 5], [b"b", 5, 3]]


def test_a_full_bucket_is_split_until_it_fits(spark):
    rng = np.random.default_rng(2)
    # Made-up hashes, most of them in one narrow range.
    hashes = np.concatenate([rng.integers(-(1 << 63), 1 << 63, 200), (5 << 50) + rng.integers(0, 1 << 50, 800), np.full(50, 77)])
    keys = spark.createDataFrame([(int(h), 10) for h in hashes], "hash long, size long")
    directory = build_directory(keys, 500)
    distinct = np.unique(hashes)
    buckets = directory.buckets(distinct)
    assert (buckets.view(np.uint64) <= distinct.view(np.uint64)).all()
    assert np.unique(buckets, return_counts=True)[1].max() <= 50
    order = np.argsort(distinct.view(np.uint64))
    assert (np.diff(buckets[order].view(np.uint64).astype(float)) >= 0).all()


def test_a_directory_without_bits_has_one_bucket():
    assert set(Directory(0).buckets(np.array([-1, 0, 7]))) == {0}
