"""Hard negatives for contrastive training, mined with threshold joins.

For every anchor the nearest rows of its own label are its positives. Hard
negatives are rows of other labels that score almost as high. Both searches
ask for rows above a threshold. An index of a block of rows leaves out the
dimensions whose share of any score is too small to reach the threshold alone; the
others give a partial score, and a row whose partial score and remaining norm
stay below the threshold is dropped before its full score is known. Thresholds
start high and are lowered until every window has enough rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.llm.storage import saved

# Rows of one block, anchors that meet it in one task, and anchors scored at once.
BLOCK, GROUP, SCORED = 8192, 4096, 64
# Norms are rounded, so bounds get this much more.
ROUNDING = 1 + 1e-9
# Thresholds of the search for positives, as shares of the largest possible score; below the last, all rows are scored.
POSITIVE_SHARES = (0.5, 0.3, 0.15)


class BlockIndex:
    """Finds the rows of a block whose inner product with a query reaches a threshold."""

    def __init__(self, rows: np.ndarray):
        # The dimensions that add least come first, so that as many as possible can be left out.
        self.order = np.argsort((rows**2).sum(axis=0), kind="stable")
        self.rows = rows[:, self.order]
        self.norms = np.sqrt(np.cumsum(self.rows**2, axis=1)) * ROUNDING
        # The largest norm of any row over its first dimensions.
        self.largest = np.concatenate([[0.0], self.norms.max(axis=0)])

    def omitted(self, length: float, threshold: float) -> int:
        """How many first dimensions can't reach ``threshold`` with a query of this ``length``, whatever it is."""
        return int(np.searchsorted(self.largest * length, threshold, "left")) - 1 if threshold > 0 else 0

    def at_least(self, queries: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, row numbers and scores of all pairs that reach the query's threshold."""
        queries = queries[:, self.order]
        lengths = np.sqrt((queries**2).sum(axis=1)) * ROUNDING
        cut = self.omitted(lengths.max(), thresholds.min())
        partial = queries[:, cut:] @ self.rows[:, cut:].T
        rest = np.outer(np.sqrt((queries[:, :cut] ** 2).sum(axis=1)) * ROUNDING, self.norms[:, cut - 1]) if cut else 0.0
        i, j = np.nonzero(partial + rest >= thresholds[:, None])
        scores = partial[i, j] + np.einsum("ij,ij->i", queries[i, :cut], self.rows[j, :cut])
        reached = scores >= thresholds[i]
        return i[reached], j[reached], scores[reached]


def nearest_of_label(index: BlockIndex, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, own: np.ndarray, own_labels: np.ndarray, k: int) -> list[tuple]:
    """(anchor number, row number, score) of each anchor's ``k`` best rows with its label, without itself."""
    found, waiting = [], np.arange(len(anchors))
    limits = np.sqrt((anchors**2).sum(axis=1)) * index.largest[-1]
    for share in (*POSITIVE_SHARES, None):
        thresholds = limits[waiting] * share if share is not None else np.full(len(waiting), -np.inf)
        i, j, scores = index.at_least(anchors[waiting], thresholds)
        fits = (labels[j] == own_labels[waiting[i]]) & (ids[j] != own[waiting[i]])
        i, j, scores = i[fits], j[fits], scores[fits]
        done = (np.bincount(i, minlength=len(waiting)) >= k) | (share is None)
        order = np.lexsort((ids[j], -scores, i))
        i, j, scores = i[order], j[order], scores[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        for n in np.flatnonzero((place < k) & done[i]):
            found.append((waiting[i[n]], j[n], scores[n]))
        waiting = waiting[~done]
        if not len(waiting):
            break
    return found


def windows_of(index: BlockIndex, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, own_labels: np.ndarray, positives: list[np.ndarray], low: int, k: int) -> list[tuple]:
    """(anchor number, positive number, row number, score) of the ``k`` best rows of other labels in each positive's window.

    A window goes from ``low`` percent of the positive's score up to that score.
    """
    found = []
    waiting = np.array([i for i, p in enumerate(positives) if (p >= 0).any()], np.int64)
    least = np.array([p[p >= 0].min() if (p >= 0).any() else 0.0 for p in positives])
    for share in (1 - (100 - low) / 400, 1 - (100 - low) / 200, low / 100):
        if not len(waiting):
            break
        last = share == low / 100
        # The last threshold is rounded down; the windows themselves are compared in whole numbers.
        thresholds = np.floor(least[waiting] * share)
        i, j, scores = index.at_least(anchors[waiting], thresholds)
        fits = labels[j] != own_labels[waiting[i]]
        i, j, scores = i[fits], j[fits], scores[fits]
        order = np.lexsort((ids[j], -scores, i))
        i, j, scores = i[order], j[order], scores[order]
        limits = np.searchsorted(i, np.arange(len(waiting) + 1))
        open_ = []
        for n, anchor in enumerate(waiting):
            rows, values = j[limits[n] : limits[n + 1]], scores[limits[n] : limits[n + 1]]
            windows = [np.flatnonzero((100 * values <= 100 * p) & (low * p <= 100 * values))[:k] for p in positives[anchor]]
            if not last and any(len(w) < k for w, p in zip(windows, positives[anchor], strict=True) if p >= 0):
                open_.append(anchor)
                continue
            found += [(anchor, number, rows[at], values[at]) for number, window in enumerate(windows) for at in window]
        waiting = np.array(open_, np.int64)
    return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _meet(anchors: DataFrame, rows: DataFrame, run: Callable[[pa.Table, BlockIndex, np.ndarray, np.ndarray, int], list[tuple]], schema: str) -> DataFrame:
    """Bring every group of anchors together with every block of rows, each pair in a task of its own.

    ``run`` gets up to ``SCORED`` anchors, the index of the block, its ids and labels, and returns rows of ``schema``.
    """
    blocks, groups = max(1, -(-rows.count() // BLOCK)), max(1, -(-anchors.count() // GROUP))
    names = [part.split()[0] for part in schema.split(", ")]

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        number = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return df.select("*", F.size("vector").alias("length"), number.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def task(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            index, ids, labels = BlockIndex(_matrix(right["vector"])), right["vec_id"].to_numpy(), right["label"].to_numpy()
            for first in range(0, len(left), SCORED):
                found += run(left.slice(first, SCORED), index, ids, labels)
        columns = zip(*found, strict=True) if found else [[] for _ in names]
        return pa.table({name: pa.array(np.array(c).astype(np.int64)) for name, c in zip(names, columns, strict=True)})

    cell = ["length", "block", "group"]
    left = dealt(anchors, "group", groups, "block", blocks).groupBy(*cell)
    return left.cogroup(dealt(rows, "block", blocks, "group", groups).groupBy(*cell)).applyInArrow(task, schema)


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows per ``keys``, ties to the smaller ``vec_id``, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80) -> DataFrame:
    """For every anchor and each of its positives, the rows of other labels that score nearly as high.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``vector``, an array
    of whole numbers; scores are inner products, exact below 2**53. The positives of an
    anchor (a row where ``is_anchor`` holds) are its ``positives`` best other
    rows of the same label. The negatives of a positive are the ``negatives``
    best rows of other labels that score at least ``low`` percent of the positive and at
    most as much as it. Ties go to the smaller ``vec_id``. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    With fewer rows in a window, all are returned; a positive with a negative
    score has none. Rows without id, label or vector, or with a null in the vector,
    take no part. Rows that repeat a ``vec_id`` count once, with the smallest
    label and vector. Only vectors of one length are compared. Other columns are ignored.
    """
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    single = vectors.where(whole).groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
    rows = saved(single.select("vec_id", "row.*"), "labelled-vectors")
    anchors = rows.where(is_anchor)

    def near(asked: pa.Table, index: BlockIndex, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        own = asked["vec_id"].to_numpy()
        found = nearest_of_label(index, ids, labels, _matrix(asked["vector"]), own, asked["label"].to_numpy(), positives)
        return [(own[i], ids[j], score) for i, j, score in found]

    best = _best(_meet(anchors, rows, near, "anchor_id long, vec_id long, score long"), ["anchor_id"], positives)
    chosen = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("vec_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores"))
    asked = saved(anchors.join(chosen, "vec_id"), "anchors")

    def hard(asked: pa.Table, index: BlockIndex, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        own, names = asked["vec_id"].to_numpy(), asked["positive_ids"].to_pylist()
        scores = [np.array(s, np.float64) for s in asked["positive_scores"].to_pylist()]
        found = windows_of(index, ids, labels, _matrix(asked["vector"]), asked["label"].to_numpy(), scores, low, negatives)
        return [(own[i], names[i][p], scores[i][p], ids[j], score) for i, p, j, score in found]

    windows = _meet(asked, rows, hard, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    result = _best(windows, ["anchor_id", "positive_id"], negatives)
    return result.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
