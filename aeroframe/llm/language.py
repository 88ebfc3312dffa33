"""Predict the language of texts, the family first and then the language within it.

Languages of one family are hard to tell apart next to the differences between
families. So linear support vector machines first choose the family; others,
one for each pair of languages of that family, then vote on the language. They
see the letters of a text as hashed groups of two and three bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.llm.ragged import as_bytes, chunks
from aeroframe.llm.storage import map_batches

# Language families by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "germanic": ["da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
UNKNOWN = "und"
# Labelled texts of each language that the classifiers learn from, at most.
TRAINING_TEXTS = 600
SLICES = 64
SIZE = 1 << 12
# Texts turned into features at once.
ROWS = 512
KEPT = np.full(256, 32, np.uint8)
KEPT[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
KEPT[ord("A") : ord("Z") + 1] = KEPT[ord("a") : ord("z") + 1]
KEPT[0x80:] = np.arange(0x80, 0x100)


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of unit length for each text: square roots of hashed byte-pair and byte-triple counts."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    padded = np.full(len(data) + 2 * len(offsets), 32, np.uint32)
    place = np.arange(len(data)) + 2 * rows
    padded[place] = KEPT[data]
    a, b, c = padded[place], padded[place + 1], padded[place + 2]
    counts = np.zeros((len(offsets) - 1) * SIZE)
    for gram in (a << 8 | b, a << 16 | b << 8 | c | 1 << 24):
        hashed = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - SIZE.bit_length() + 1)
        counts += np.bincount(rows * SIZE + hashed, minlength=len(counts))
    table = np.sqrt(counts).reshape(-1, SIZE).astype(np.float32)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def separate(x: np.ndarray, positive: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """A linear support vector machine (squared hinge loss, both sides of equal weight) by accelerated gradient descent."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1]))
        pull = share * slack * y
        slope = penalty * ahead - 2 * np.append(x.T @ pull, pull.sum())
        following = ahead - 0.2 * slope
        ahead = following + step / (step + 3) * (following - weights)
        weights = following
    return weights


@dataclass
class Choice:
    """Chooses between classes by one linear classifier for each pair of them."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def learn(cls, x: np.ndarray, labels: np.ndarray) -> Choice:
        classes = sorted(set(labels.tolist()))
        pairs = [(x[(labels == a) | (labels == b)], labels[(labels == a) | (labels == b)] == a) for a, b in combinations(classes, 2)]
        return cls(classes, np.array([separate(*p) for p in pairs], np.float32).reshape(-1, x.shape[1] + 1))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the class with most votes for each row, and how sure its weakest vote is (0 to 1)."""
        n = len(self.classes)
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        votes, weakest = np.zeros((len(x), n)), np.full((len(x), n), np.inf)
        for (a, b), margin in zip(combinations(range(n), 2), margins.T, strict=True):
            for winner, by in ((a, margin), (b, -margin)):
                votes[:, winner] += (by > 0) + 1e-3 * np.tanh(by)
                weakest[:, winner] = np.minimum(weakest[:, winner], by)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-4 * np.clip(weakest[np.arange(len(x)), best], -20, 20)))


@dataclass
class LanguageModel:
    families: Choice
    languages: list[Choice]

    @classmethod
    def learn(cls, x: np.ndarray, labels: list[str]) -> LanguageModel:
        languages = np.array(labels, object)
        family = np.array([FAMILY_OF.get(code, code) for code in labels], object)
        families = Choice.learn(x, family)
        return cls(families, [Choice.learn(x[family == f], languages[family == f]) for f in families.classes])

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(x)
        found = np.full(len(x), UNKNOWN, object)
        for number, choice in enumerate(self.languages):
            rows = np.flatnonzero(family == number)
            language, sure = choice.predict(x[rows])
            found[rows] = np.array(choice.classes, object)[language]
            score[rows] *= sure
        return found, score


def learn_languages(labelled: DataFrame, per_language: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Fit the classifiers on at most ``per_language`` texts of each value of ``lang``; None if there are no labelled texts."""
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    chosen = usable.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"))
    # A frequent language is first cut down slice by slice, so no task gathers it whole.
    for keys in (["lang", "slice"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= per_language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = as_bytes(batch.column(1))
            for a, b in _groups(offsets):
                rows = features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]).astype(np.float16)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array([r.tobytes() for r in rows])], ["lang", "features"])

    # At most ``per_language`` rows for each language.
    rows = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"])
    found = map_batches(rows.select("lang", "text"), run, "lang string, features binary").toArrow()
    if not len(found):
        return None
    x = np.frombuffer(b"".join(found["features"].to_pylist()), np.float16).reshape(len(found), SIZE).astype(np.float32)
    return LanguageModel.learn(x, found["lang"].to_pylist())


def _groups(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    for a, b in chunks(offsets):
        for first in range(a, b, ROWS):
            yield first, min(b, first + ROWS)


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with the predicted language ``lang_pred`` and its ``score`` (0 to 1), from the whole ``text`` alone.

    A null text and one without a letter have the language ``und`` with score
    0, as has every text if there is no model. All columns are kept, but for
    earlier ones with these two names, which are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = as_bytes(batch.column(len(names)))
            for a, b in _groups(offsets):
                part = data[offsets[a] : offsets[b]]
                limits = offsets[a : b + 1] - offsets[a]
                found, score = model.predict(features(part, limits)) if model else (np.full(b - a, UNKNOWN, object), np.zeros(b - a))
                letters = np.concatenate([[0], np.cumsum((KEPT[part] != 32) & (part < 0x80))])[limits]
                for i in np.flatnonzero(np.diff(letters) == 0):
                    if not any(map(str.isalpha, part[limits[i] : limits[i + 1]].tobytes().decode())):
                        found[i], score[i] = UNKNOWN, 0.0
                rows = [c.slice(a, b - a) for c in batch.columns[: len(names)]]
                yield pa.RecordBatch.from_arrays([*rows, pa.array(found, pa.string()), pa.array(score, pa.float64())], [*names, "lang_pred", "score"])

    schema = docs.select("*", F.lit("").cast("string").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    schema["lang_pred"].nullable = schema["score"].nullable = True
    return map_batches(docs.select("*", F.col("text").alias("whole_text")), run, schema)
