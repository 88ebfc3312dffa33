"""Byte-pair encoding and decoding with a trie of distinct words.

Two tokens can stand side by side in an encoding exactly if encoding their
joined text gives the two back. So the encoding of a text's prefix is fixed by
its last token alone: the one that may follow the encoding of what stands
before it. Distinct words go into a trie, and a depth-first walk gives each
node its last token; words that share a prefix share the states of that
prefix, which are computed once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from aeroframe.llm.storage import map_batches
from aeroframe.llm.words import BYTE_OF, WordCodes, WordSplitter

WORD_END = "</w>"
# Characters of text encoded at once, which bounds the trie.
CHUNK_CHARS = 1_000_000
# Token pairs whose compatibility a task remembers before it starts afresh.
MAX_PAIRS = 1_000_000
END = None


class Merges:
    """The vocabulary and merge order of a tokenizer whose words end in ``</w>``."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        self.inner: dict[str, int] = {}
        self.final: dict[str, int] = {}
        for text, token in vocab.items():
            ends = text.endswith(WORD_END) and text != WORD_END
            (self.final if ends else self.inner)[text.removesuffix(WORD_END if ends else "").translate(BYTE_OF)] = token
        self.longest = max(map(len, [*self.inner, *self.final]))
        self.length = {t: len(s) for s, t in [*self.inner.items(), *self.final.items()]}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[a], vocab[b]
            self.rank[pair] = rank
            self.parts[vocab[a + b]] = rank, *pair
        self.known: dict[int, bool] = {}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the encoder leaves ``left`` and ``right`` as two tokens.

        Undoes the merges next to their border, the latest first. A merge
        across the border that comes before the one just undone would have
        been taken instead. Of equal merges the left one is taken first.
        """
        key = left << 32 | right
        if (known := self.known.get(key)) is not None:
            return known
        before, free = len(self.rank), True
        base = (-1, -1, -1)
        while True:
            if self.rank.get((left, right), before) < before:
                free = False
                break
            a, b = self.parts.get(left, base), self.parts.get(right, base)
            if a[0] < 0 and b[0] < 0:
                break
            if a[0] > b[0]:
                before, left = a[0], a[2]
            else:
                before, right = b[0] + 1, b[1]
        self.known[key] = free
        return free

    def _last(self, tail: str, at: int, last: list[int], tokens: dict[str, int]) -> int:
        """The last token of a prefix of ``at`` characters that ends with ``tail``, given the last tokens of its shorter prefixes."""
        for size in range(len(tail), 0, -1):
            token = tokens.get(tail[-size:])
            if token is not None and (size == at or self.may_follow(last[at - size], token)):
                return token
        raise ValueError(f"no token ends {tail!r}")

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word. A word's final character may only be part of a token that ends words."""
        if len(self.known) > MAX_PAIRS:
            self.known.clear()
        trie: dict = {}
        for number, word in enumerate(words):
            node = trie
            for c in word[:-1]:
                node = node.setdefault(c, {})
            node.setdefault(END, []).append(number)
        found: list[list[int]] = [[] for _ in words]
        last = [0] * (max(map(len, words), default=0) + 1)
        # Of the characters down to a node, only those that a token can hold are kept.
        waiting = [(trie, 0, "")]
        while waiting:
            node, depth, tail = waiting.pop()
            if depth:
                last[depth] = self._last(tail, depth, last, self.inner)
            for c, below in node.items():
                if c is not END:
                    waiting.append((below, depth + 1, (tail + c)[-self.longest :]))
                    continue
                for number in below:
                    at = depth + 1
                    token = self._last(words[number][-self.longest :], at, last, self.final)
                    ids = [token]
                    while at := at - self.length[token]:
                        token = last[at]
                        ids.append(token)
                    found[number] = ids[::-1]
        return found


class Codec:
    """Encodes and decodes texts as the tokenizer file at ``path`` does."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.merges = Merges(json.load(file)["model"])
        tokenizer = Tokenizer.from_file(path)
        self.codes = WordCodes(WordSplitter(tokenizer), self.merges.encode_words)
        self.shown = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        ids, counts = self.codes.encode(texts)
        return np.split(ids, np.cumsum(counts)[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own strings joined by spaces: this kind of tokenizer file names no decoder."""
        return " ".join(map(self.shown.__getitem__, ids.tolist()))


def text_groups(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts of about ``limit`` characters together; a longer one stands alone."""
    group: list[str] = []
    size = 0
    for text in texts:
        if group and size + len(text) > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def encode_documents(docs: DataFrame, tokenizer_path: str, *, with_ids: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Encode and decode every whole text of ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit integers) and ``decoded_sha256``; with ``with_ids``
    also the ``ids`` themselves. A null or empty text has no tokens. Repeated
    rows give repeated results; of the other columns, those in ``keep`` follow. Nothing is
    shuffled: each task encodes the texts it reads.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(tokenizer_path)
        for batch in batches:
            ids_of_rows, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            at = 0
            for group in text_groups(texts):
                ids = codec.encode(group)
                columns = {
                    "doc_id": ids_of_rows.slice(at, len(group)),
                    "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(x.astype("<u4")).hexdigest() for x in ids]),
                    "decoded_sha256": pa.array([hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in ids]),
                }
                if with_ids:
                    flat = np.concatenate(ids).astype(np.int32)
                    limits = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(limits, flat)
                columns |= {name: batch.column(2 + i).slice(at, len(group)) for i, name in enumerate(keep)}
                at += len(group)
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    schema += "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in keep)
    return map_batches(docs.select("doc_id", "text", *keep), run, schema)
