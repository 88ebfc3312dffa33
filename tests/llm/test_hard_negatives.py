"""Hard negatives against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeroframe.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, vector array<long>, score string"


def _plain(rows: list[tuple], every: int, k: int, low: int) -> set[tuple]:
    rows = [(i, label, np.array(v)) for i, label, v in rows if None not in (i, label, v) and None not in v]
    found = set()
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-int(vector @ v), i, own) for i, own, v in rows if i != anchor and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            window = [(-n, i) for n, i, own in scored if own != label and low * -p <= 100 * -n <= 100 * -p]
            found |= {(anchor, positive, rank, i, -p, n) for rank, (n, i) in enumerate(window[:k], 1)}
    return found


@pytest.mark.parametrize(("block", "group"), [(8192, 4096), (40, 7)])
def test_windows_equal_those_of_all_pairs(spark, monkeypatch, block, group):
    monkeypatch.setattr(mining, "BLOCK", block)
    monkeypatch.setattr(mining, "GROUP", group)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 12)) * 60
    vectors = np.floor(centres[rng.integers(0, 5, 400)] + rng.normal(size=(400, 12)) * 40).astype(int)
    # Made-up vectors: a third are the same one, some are zero or point away from all others.
    vectors[::3] = vectors[0]
    vectors[1:30:4] = 0
    vectors[2:30:4] = -vectors[0]
    rows = [(int(i), int(label), [int(x) for x in v]) for i, label, v in zip(rng.permutation(2000)[:400], rng.integers(0, 3, 400), vectors, strict=True)]
    rows += [(5000, 1, None), (5010, None, [1] * 12), (5020, 1, [1, None]), (5030, 1, [1, 2]), (5040, 2, [2, 1]), (None, 1, [1] * 12), (5050, 9, [7] * 12)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = mining.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == _plain(rows, 10, 5, 80)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_no_rows_and_repeated_ids(spark):
    table = spark.createDataFrame([(10, 1, [3, 0]), (10, 1, [3, 0]), (11, 1, [3, 1]), (12, 2, [3, 0]), (12, 3, [0, 0])], "vec_id long, label int, vector array<long>")
    assert [tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") == 10).collect()] == [(10, 11, 1, 12, 9, 9)]
    assert mining.hard_negatives(table.limit(0), F.col("vec_id") == 10).collect() == []


def test_dimensions_are_left_out_and_no_pair_is_lost():
    rng = np.random.default_rng(6)
    spread = np.arange(5, 69, 2)
    rows, queries = (np.floor(rng.normal(size=(n, 32)) * spread) for n in (500, 20))
    index = mining.BlockIndex(rows)
    scores = queries @ rows.T
    thresholds = np.partition(scores, -9, axis=1)[:, -9]
    lengths = np.sqrt((queries**2).sum(axis=1))
    assert index.omitted(lengths.max(), thresholds.min()) > 3
    i, j, found = index.at_least(queries, thresholds)
    assert set(zip(i, j, found, strict=True)) == {(a, b, scores[a, b]) for a, b in zip(*np.nonzero(scores >= thresholds[:, None]), strict=True)}
