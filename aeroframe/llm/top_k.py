"""Exact nearest vectors by inner product, read from sorted lists without random access.

For every block of candidates each dimension is a sorted list. A query reads
the lists from the end that favours it, all to the same depth. What it has
read of a candidate, with the best and the worst that the unread rest can
add, bounds the candidate's score from above and below. Reading stops once
no candidate outside a short list can reach the k-th best lower bound; only the
short list is then scored in full. Bounds of all candidates and queries of a
block come from matrix products. Queries start at the depth that those before
them needed; lists read to the end give the scores themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.llm.storage import saved

# Rows of one block of candidates, queries that meet it in one task, and queries read together.
CANDIDATES, QUERIES, TOGETHER = 4096, 16384, 512
SHORT_LIST = 8


def best_of_block(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, together: int = TOGETHER) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query the numbers, ids and scores of its ``k`` best rows (ties to the smaller id), without rows that have its own id."""
    lists = np.sort(rows, axis=0)
    found, depth = [], max(1, len(rows) // 8)
    for first in range(0, len(queries), together):
        part = slice(first, first + together)
        best, depth = _read_lists(queries[part], own[part], rows, lists, ids, k, depth)
        found += [(number + first, names, scores) for number, names, scores in best]
    return found


def _read_lists(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, lists: np.ndarray, ids: np.ndarray, k: int, depth: int) -> tuple[list, int]:
    """The best rows of some queries, and the depth at which half of them were done."""
    n, half = len(rows), 0
    found: list = [None] * len(queries)
    waiting = np.arange(len(queries))
    while len(waiting):
        if depth >= n:
            scores = queries[waiting] @ rows.T
            scores[own[waiting, None] == ids[None, :]] = -np.inf
            for i, query in enumerate(waiting):
                least = np.partition(scores[i], n - k)[n - k] if n > k else -np.inf
                short = np.flatnonzero((scores[i] >= least) & (ids != own[query]))
                best = short[np.lexsort((ids[short], -scores[i][short]))[:k]]
                found[query] = np.full(len(best), query), ids[best], scores[i][best]
            half = half or n
            break
        gain, loss = np.maximum(queries[waiting], 0), np.minimum(queries[waiting], 0)
        top, bottom = lists[n - depth], lists[depth - 1]
        upper = gain @ np.maximum(rows, top).T + loss @ np.minimum(rows, bottom).T
        lower = gain @ np.where(rows >= top, rows, lists[0]).T + loss @ np.where(rows <= bottom, rows, lists[-1]).T
        itself = own[waiting, None] == ids[None, :]
        upper[itself] = lower[itself] = -np.inf
        least = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(waiting), -np.inf)
        able = (upper >= least[:, None]) & ~itself
        ready = able.sum(axis=1) <= SHORT_LIST * k
        for i in np.flatnonzero(ready):
            short = np.flatnonzero(able[i])
            scores = rows[short] @ queries[waiting[i]]
            best = np.lexsort((ids[short], -scores))[:k]
            found[waiting[i]] = np.full(len(best), waiting[i]), ids[short][best], scores[best]
        waiting = waiting[~ready]
        if not half and 2 * len(waiting) <= len(queries):
            half = depth
        depth *= 2
    return found, half


def _usable(vectors: DataFrame) -> DataFrame:
    """Each ``vec_id`` once; rows without id or vector, or with a null in it, are left out."""
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return vectors.select("vec_id", "vector").where(whole).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def exact_top_k(vectors: DataFrame, is_query: F.Column, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; inner
    products are exact below 2**53. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query
    never finds itself. Vectors are compared with those of the same length.
    Null vectors, vectors that hold a null and rows without ``vec_id`` take no
    part; of rows with the same ``vec_id`` the one with the smallest vector
    counts. Other columns are ignored. With fewer than ``k`` other rows, all are
    returned.

    Every block of queries meets every block of candidates, each pair in a
    task of its own, so memory does not depend on the number of rows.
    """
    usable = saved(_usable(vectors), "vectors")
    queries = usable.where(is_query)
    blocks, groups = (max(1, -(-df.count() // size)) for df, size in ((usable, CANDIDATES), (queries, QUERIES)))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        number = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return df.select("vec_id", "vector", F.size("vector").alias("size"), number.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            (own, queries), (ids, rows) = ((t["vec_id"].to_numpy(), _matrix(t["vector"])) for t in (left, right))
            found = best_of_block(queries, own, rows, ids, min(k, len(rows)))
        number, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
        own = left["vec_id"].to_numpy()[number] if found else number
        return pa.table({"query_id": own.astype(np.int64), "vec_id": ids.astype(np.int64), "score": scores.astype(np.int64)})

    cell = ["size", "block", "group"]
    asked = dealt(queries, "group", groups, "block", blocks).groupBy(*cell)
    near = asked.cogroup(dealt(usable, "block", blocks, "group", groups).groupBy(*cell)).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)
