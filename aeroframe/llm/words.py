"""Split texts into the words of a lower-casing word tokenizer, many texts at a time.

The tokenizer normalises a text (NFC, lower case), cuts it into contractions,
runs of letters, single digits and runs of other signs, and encodes each of
these words on its own. A text's ids are therefore those of its words, and a
word that occurs a million times needs encoding once.

Words are given as strings with one character per UTF-8 byte.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable

import numpy as np
from tokenizers import Tokenizer

from aeroframe.llm.ragged import positions

SPACE, LETTER, NUMBER, OTHER = range(4)
# Distinct words remembered by a task before it starts afresh.
MAX_WORDS = 1_000_000
APOSTROPHE = ord("'")


def _classes(size: int) -> np.ndarray:
    """The character class of each code point; those that need the tokenizer's own rules are 255."""
    table = np.full(size, 255, np.uint8)
    for code in [*range(0x130), *range(0x131, 0x250), *range(0x2010, 0x2028)]:
        kind = unicodedata.category(chr(code))
        table[code] = {"L": LETTER, "N": NUMBER}.get(kind[0], OTHER)
    table[[9, 10, 11, 12, 13, 32, 0x85, 0xA0]] = SPACE
    return table


CLASS = _classes(0x3000)


def byte_characters() -> dict[int, int]:
    """The printable character that byte-level tokenizers write for each byte, as a map from character to byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: b for b in shown} | {256 + i: b for i, b in enumerate(hidden)}


BYTE_OF = byte_characters()
SHOWN_AS = {b: c for c, b in BYTE_OF.items()}


class WordSplitter:
    """Words of whole texts under the rules of one tokenizer file."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        # With brackets around it, split() also gives the special tokens, at odd places.
        self.marks = re.compile(f"({'|'.join(map(re.escape, sorted(self.special)))})")

    def _other(self, text: str) -> list[str]:
        """Words of a text with special tokens or rare characters; a special token is marked by a leading space."""
        words = []
        for number, part in enumerate(self.marks.split(text) if self.special else [text]):
            if number % 2:
                words.append(" " + part)
            elif part:
                part = self.tokenizer.normalizer.normalize_str(part)
                words += [word.translate(BYTE_OF) for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
        return words

    def split(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """All words of ``texts`` in order, and how many each text has."""
        joined = "\n".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        plain = not len(codes) or codes.max() < len(CLASS) and CLASS[codes].max() < 255
        if "<|" in joined or not plain:
            if len(texts) > 1:
                parts = [self.split([t]) for t in texts]
                return [w for words, _ in parts for w in words], np.concatenate([n for _, n in parts])
            words = self._other(texts[0])
            return words, np.array([len(words)])
        return self._plain(joined, np.array([len(t) for t in texts], np.int64))

    def _plain(self, joined: str, lengths: np.ndarray) -> tuple[list[str], np.ndarray]:
        codes = np.frombuffer((joined.lower() + "\n\n\n").encode("utf-32-le"), np.uint32)
        kind = CLASS[codes]
        begins = np.ones(len(codes), bool)
        begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
        begins &= kind != SPACE
        at = np.flatnonzero((codes == APOSTROPHE) & begins)
        if len(at):
            one, two = codes[at + 1], codes[at + 2]
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = ~short & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
            begins[at[short | long] + 1] = False
            after = np.concatenate([at[short] + 2, at[long] + 3])
            begins[after[kind[after] == LETTER]] = True
        kept = kind != SPACE
        place = np.cumsum(kept) + np.cumsum(begins) - 1
        spread = np.full(int(place[-1]) + 1, 10, np.uint32)
        spread[place[kept]] = codes[kept]
        words = spread.tobytes().decode("utf-32-le").encode().decode("latin-1").split("\n")[1:]
        limits = np.concatenate([[0], np.cumsum(lengths + 1)])
        return [w for w in words if w] if "" in words[-1:] else words, np.diff(np.searchsorted(np.flatnonzero(begins), limits))


class WordCodes:
    """Encodes texts through a table of the words met so far.

    ``encode_words`` gives the ids of distinct new words. The table is dropped
    once it holds ``MAX_WORDS`` words, so memory does not follow the input.
    """

    def __init__(self, splitter: WordSplitter, encode_words: Callable[[list[str]], Iterable[list[int]]]):
        self.splitter, self.encode_words = splitter, encode_words
        self._clear()

    def _clear(self) -> None:
        self.index = {" " + s: i for i, s in enumerate(self.splitter.special)}
        self.ids = array("I", self.splitter.special.values())
        self.starts = array("q", range(len(self.index) + 1))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many each text has."""
        words, counts = self.splitter.split(texts)
        if len(self.index) > MAX_WORDS:
            self._clear()
        fresh = list(set(words).difference(self.index))
        for word, ids in zip(fresh, self.encode_words(fresh), strict=True):
            self.index[word] = len(self.index)
            self.ids.extend(ids)
            self.starts.append(len(self.ids))
        which = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        starts = np.array(self.starts)
        lengths = np.diff(starts)[which]
        ids = np.array(self.ids, np.uint32)[positions(starts[which], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return ids, np.diff(ends)
