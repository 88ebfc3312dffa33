"""Repeated passages, near duplicates and benchmark leaks against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest

from aeroframe.llm import byte_repeats, decontaminate, simhash, word_repeats


def _texts(seed: int) -> list[tuple[int, str | None]]:
    """Made-up texts that share passages of all lengths, with nulls, empty ones, copies and one repetitive text."""
    rng = random.Random(seed)
    words = ["an", "bé", "cat", "dog", "eel", "fox", "gnu", "hen"]
    passages = [rng.choices(words, k=rng.randrange(3, 40)) for _ in range(6)]
    texts: list[str | None] = [None, "", " \n", "an " * 60]
    for _ in range(30):
        parts = [rng.choice(passages) if rng.random() < 0.5 else rng.choices([*words, str(rng.random())], k=9) for _ in range(3)]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    texts += texts[5:9]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


def _covered(items: dict[int, list], width: int) -> dict[int, list[bool]]:
    seen: dict[tuple, int] = {}
    for doc in sorted(items):
        for i in range(len(items[doc]) - width + 1):
            seen.setdefault(tuple(items[doc][i : i + width]), doc)
    found = {}
    for doc, own in items.items():
        cover = [False] * len(own)
        for i in range(len(own) - width + 1):
            if seen[tuple(own[i : i + width])] < doc:
                cover[i : i + width] = [True] * width
        found[doc] = cover
    return found


@pytest.fixture
def small_batches(spark):
    """Three rows at a time, so that equal strings meet in buckets and not within a batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_repeated_words_and_bytes(spark, small_batches):
    rows = _texts(1)
    docs = spark.createDataFrame([(*r, "x") for r in [*rows, (None, rows[9][1])]], "doc_id long, text string, spans string")
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    cover = _covered(words, 13)
    found = {r.doc_id: r for r in word_repeats.remove_repeated_words(docs).collect()}
    for doc, own in words.items():
        kept = " ".join(w for w, out in zip(own, cover[doc], strict=True) if not out)
        assert (found[doc].n_words, found[doc].n_removed, found[doc].kept) == (len(own), sum(cover[doc]), kept)
    assert found[None].n_removed == 0

    data = {d: list((t or "").encode()) for d, t in rows}
    cover = _covered(data, 50)
    found = {r.doc_id: r for r in byte_repeats.remove_repeats(docs, digest=True).collect()}
    texts = {r.doc_id: r for r in byte_repeats.remove_repeats(docs).collect()}
    assert sum(map(sum, cover.values())) > 0
    for doc, own in data.items():
        kept = bytes(b for b, out in zip(own, cover[doc], strict=True) if not out)
        assert (found[doc].n_removed, found[doc].kept_sha256) == (sum(cover[doc]), hashlib.sha256(kept).hexdigest())
        assert texts[doc].text == (None if dict(rows)[doc] is None else kept.decode(errors="ignore"))
        assert texts[doc].spans == "x"
    assert byte_repeats.remove_repeats(docs.limit(0)).count() == 0


def test_heavy_tokens_are_dealt_by_content():
    data = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz" * 8, np.uint8)
    offsets = np.array([0, len(data)])
    plain, parts = byte_repeats.anchored(data, offsets, 50, np.zeros(0, np.int64))
    token = byte_repeats.tokens(data)[plain.starts[:1] + plain.marks[:1]].astype(np.uint64)[0] >> np.uint64(1)
    split, parts = byte_repeats.anchored(data, offsets, 50, np.array([token] * 4, np.int64))
    assert split.windows.sum() == plain.windows.sum() == len(data) - 49
    by_content = {}
    for start, length, part in zip(split.starts, split.lengths, parts, strict=True):
        assert by_content.setdefault(data[start : start + length].tobytes(), part) == part


def test_linked_fingerprints(spark):
    rng = random.Random(2)
    prints = [0, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(150):
        flips = sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5)))
        prints.append(rng.choice(prints) ^ flips)
    prints = sorted(set(prints))
    label = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            label[i] = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    distinct = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "print long, first long")
    edges = simhash.links(distinct, 3, slice_size=5).collect()
    own = list(range(len(prints)))
    for _ in prints:
        for a, b in edges:
            own[a] = own[b] = min(own[a], own[b])
    assert own == label


def test_near_duplicates_of_odd_texts(spark):
    rows = [(5, "One two three four"), (3, "one  TWO three\nfour"), (9, None), (8, ""), (7, "quite another text altogether"), (None, "one two three four")]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[5].component_id, found[3].component_id, found[7].component_id) == (3, 3, 7)
    assert (found[9].component_id, found[9].fingerprint) == (8, "0" * 16)
    assert found[None].component_id is None


def test_benchmark_leaks(spark):
    item = "which of these seven rivers runs north through the old town before it meets the sea"
    rows = [
        (1, "Intro. " * 500 + item.upper() + "! the end"), (2, "clean text " * 50), (3, None), (4, ""), (None, item),
        (5, item.replace("the sea", "a lake")), (6, " ".join(item.split()[:9])), (7, item), (7, item),
    ]
    benchmark = spark.createDataFrame([(10, item), (10, item), (11, "too short"), (12, None), (None, item)], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 10), (5, 10), (7, 10)}
    assert found[1, 10] == 1.0 and 0.8 <= found[5, 10] < 1
    assert sorted(r.doc_id or 0 for r in decontaminate.without_leaks(docs, benchmark).collect()) == [0, 2, 3, 4, 6]


def test_short_benchmark_items(spark):
    """Items of fewer than five words, and items in scripts without spaces, are found inside a text."""
    items = [(1, "Blue whales sing"), (2, "Quokka?"), (3, "最も高い山は何ですか"), (4, "山河"), (5, "?!"), (6, "whales sing low")]
    texts = [(1, "they say blue whales, sing at night"), (2, "a quokka and a quokka"), (3, "では日本で最も高い山は何ですかと聞いた"), (4, "其山河甚美"), (5, "..."), (6, "blue sing whales; quokkas; 山の河")]
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {(i, i): 1.0 for i in (1, 2, 3, 4)}


def test_repeated_bytes_of_a_long_text(spark):
    """A passage across the border of two parts of a long text is found whole, and nothing else is."""
    rng = random.Random(4)
    long = "".join(rng.choices("abcdefgh ", k=700_000))
    passages = [long[at : at + 400] for at in ((1 << 18) - 200, (1 << 19) - 30, 699_600)]
    rows = [(1, "1" * 60 + "2".join(passages)), (2, long)]
    found = byte_repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = long
    for passage in passages:
        kept = kept.replace(passage, "")
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: kept}
