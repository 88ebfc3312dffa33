"""Encoding, token files and token counts against the tokenizer libraries."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from aeroframe.llm import bpe, token_counts, token_files

# Made up to reach the splitting rules: contractions, digits, rare letters, special tokens, white space.
ODD = [
    "", None, "\n \t", "don't 'sam 're''s ''s we'll l'ldx 12½3", "<|startoftext|>Hi<|endoftext|> <|x|><|endoftext|>", "İstanbul ΣΑΣ ΟΔΟΣ 日本語 é ǅ",
    "a\x00b it’s 🙂🙂 x\x1cy\x85z", "'", "'r", "ÀÉÎ ß straße", "x" * 3000, "ab\n'd", "The theory, the other; the then.", "The theory, the other; the then.",
]


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "extra") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_words_encode_and_decode_like_the_library(word_file):
    library, own = Tokenizer.from_file(word_file), bpe.Codec(word_file)
    for text in ODD:
        want = library.encode(text or "", add_special_tokens=False).ids
        ids = own.encode([text or ""])[0]
        assert ids.tolist() == want
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)
    together = own.encode([t or "" for t in ODD])
    assert [len(x) for x in together] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in ODD]


def test_many_special_tokens_and_long_words(word_file):
    library, own = Tokenizer.from_file(word_file), bpe.Codec(word_file)
    for text in ["a<|endoftext|>" * 5000, "<|endoftext|><|startoftext|>b", "abcab" * 40_000]:
        assert own.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_runs_of_blanks():
    """Made-up texts; shorter runs are compared with the library, which can't encode the longest."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    (encoding, lengths), (alone, _) = token_counts.load_encoding(path), token_counts.load_encoding(path, token_counts.BLANKS)
    for blanks in (" " * 20_000, "\n" * 10_001, " \t\u3000" * 5000, " " * 9999):
        for text in (blanks, f"a{blanks}b", f"{blanks}b {blanks}", f"x {blanks}\x1c{blanks}1"):
            assert token_counts.encode(encoding, alone, text).tolist() == encoding.encode_ordinary(text)
    text = "a" + " " * 2_000_000 + "b"
    assert lengths[token_counts.encode(encoding, alone, text)].sum() == len(text)


def test_every_row_is_encoded(odd_docs, word_file):
    rows = {r.doc_id: r for r in bpe.encode_documents(odd_docs, word_file, with_ids=True).collect()}
    assert len(rows) == len(ODD)
    assert rows[0].n_tokens == rows[1].n_tokens == 0
    assert rows[12].ids == rows[13].ids == Tokenizer.from_file(word_file).encode(ODD[12], add_special_tokens=False).ids
    assert bpe.encode_documents(odd_docs.limit(0), word_file).count() == 0


@pytest.mark.parametrize("kind", [token_files.BITS, token_files.BYTES])
def test_planes_give_the_ids_back(kind):
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1003, dtype=np.uint32)
    for part in (ids, ids[:1], ids[:0]):
        assert (token_files.join_planes(token_files.split_planes(part, kind), len(part), kind) == part).all()


def test_token_file_round_trip(spark, odd_docs, word_file, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_file(odd_docs, path, word_file, end_id=2, planes=token_files.BITS)
    library = Tokenizer.from_file(word_file)
    start = 0
    sums = {r.doc_id: r.ids_crc32 for r in token_files.token_file_checksums(spark, path).collect()}
    for row, text in zip(token_files.read_token_file(spark, path).orderBy("doc_id").collect(), ODD, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert sums[row.doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_tables_without_rows(spark, odd_docs, word_file, scratch_dir):
    path = os.path.join(scratch_dir, "nothing")
    token_files.write_token_file(odd_docs.limit(0), path, word_file, end_id=2)
    assert token_files.read_token_file(spark, path).count() == token_files.token_file_checksums(spark, path).count() == 0
    assert token_counts.section_token_counts(odd_docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).count() == 0


def test_tokens_go_to_the_section_that_the_rule_names():
    ends, sections = np.array([3, 8, 10]), np.array([4, 10])
    assert [x.tolist() for x in token_counts.attribute(ends, sections, token_counts.FIRST)] == [[2, 1], [1, 0]]
    assert [x.tolist() for x in token_counts.attribute(ends, sections, token_counts.LARGEST)] == [[1, 2], [0, 1]]


def test_lines_get_the_tokens_that_start_in_them(odd_docs):
    """Against decoding the tokens one by one."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, _ = token_counts.load_encoding(path)
    found = {(r.doc_id, r.section): r.n_tokens for r in token_counts.section_token_counts(odd_docs, path).collect()}
    for i, text in enumerate(ODD):
        at, data = 0, (text or "").encode()
        counts = [0] * (data.count(b"\n") + (not data.endswith(b"\n")))
        for token in encoding.encode_ordinary(text or ""):
            counts[data[:at].count(b"\n")] += 1
            at += len(encoding.decode_single_token_bytes(token))
        assert counts == [n for (doc, _), n in sorted(found.items()) if doc == i]


def test_section_counts_add_up_to_the_whole_text(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, _ = token_counts.load_encoding(path)
    rows = token_counts.section_token_counts(odd_docs, path).collect()
    for i, text in enumerate(ODD):
        own = [r for r in rows if r.doc_id == i]
        assert sum(r.n_tokens for r in own) == len(encoding.encode_ordinary(text or ""))
        assert sum(r.n_chars for r in own) == len(text or "")
