"""Token counts of the sections of a text, from one encoding of the whole text.

Encoding each section on its own gives other tokens at its edges than the
whole text has. Here a text is encoded once. A byte-level tokenizer loses
nothing, so the lengths of the tokens say which part of the text each covers,
and joining these intervals with those of the sections attributes every token.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from aeroframe.llm.storage import map_batches

# How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern sees it. A long run of it exceeds what the search for the pattern can remember; this one for it alone can't.
BLANKS = r"\s+"
LONG_BLANKS = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")
FIRST, LARGEST = "first", "largest"
NEWLINE = 10
SCHEMA = "doc_id long, section int, start long, n_chars long, n_tokens long, n_crossing long"


def load_encoding(path: str, pattern: str = PATTERN) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file and the length of every token in bytes."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), lengths


def encode(encoding: tiktoken.Encoding, blanks: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text; ``blanks`` has the same vocabulary and the pattern ``BLANKS``.

    The main pattern takes a run of blanks as one piece, but for the last blank before a word, so a long run is encoded apart.
    """
    parts, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [(encoding, text[at : run.start()]), (blanks, text[run.start() : end])]
        at = end
    return np.concatenate([by.encode_to_numpy(part, disallowed_special=()) for by, part in [*parts, (encoding, text[at:])]])


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens each section gets, and how many of those reach into another section.

    Both arguments are ascending ends of adjoining intervals from 0 on. A token
    in several sections goes to the one with its first byte, or by the rule
    ``largest`` to the one that holds most of it (the earlier of equals).
    """
    token_starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, token_starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    crossing = np.flatnonzero(first != last)
    if rule == LARGEST:
        for i in crossing:
            limits = np.clip(np.concatenate([[0], section_ends])[first[i] : last[i] + 2], token_starts[i], token_ends[i])
            first[i] += int(np.argmax(np.diff(limits)))
    n = len(section_ends)
    return np.bincount(first, minlength=n), np.bincount(first[crossing], minlength=n)


def section_token_counts(docs: DataFrame, ranks_path: str, rule: str = FIRST) -> DataFrame:
    """Tokens of every line of every text, from one encoding of the whole text.

    A section is a line with the newline that ends it, so sections cover the
    text. Returns one row per section: ``doc_id``, its number ``section`` from
    0, ``start`` and ``n_chars`` in characters, ``n_tokens`` and how many of
    these reach into another section (``n_crossing``). A document's counts add
    up to the length of its encoding. Null and empty texts have one empty
    section with no tokens, repeated rows give repeated results, and other
    columns are ignored. No shuffle takes place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = load_encoding(ranks_path)
        blanks, _ = load_encoding(ranks_path, BLANKS)
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            size = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data = np.frombuffer((text or "").encode(), np.uint8)
                ends = np.flatnonzero(data == NEWLINE) + 1
                if not len(ends) or ends[-1] < len(data):
                    ends = np.append(ends, len(data))
                ids = encode(encoding, blanks, text or "")
                tokens, crossing = attribute(np.cumsum(lengths[ids]), ends, rule) if len(ids) else (np.zeros(1, int), np.zeros(1, int))
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[np.concatenate([[0], ends])]
                found.append((np.full(len(ends), -1 if doc_id is None else doc_id), np.full(len(ends), doc_id is None), np.arange(len(ends)), chars[:-1], np.diff(chars), tokens, crossing))
                size += len(ends)
                if size > 100_000:
                    yield _rows(found)
                    found, size = [], 0
            if found:
                yield _rows(found)

    return map_batches(docs.select("doc_id", "text"), run, SCHEMA)


def _rows(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    doc_id, unknown, section, *numbers = (np.concatenate(x) for x in zip(*found, strict=True))
    columns = [pa.array(doc_id, pa.int64(), mask=unknown), pa.array(section, pa.int32()), *(pa.array(x, pa.int64()) for x in numbers)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "section", "start", "n_chars", "n_tokens", "n_crossing"])
