"""Merkle trees against a plain version that builds them in memory."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from aeroframe.llm import merkle


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes: list[tuple[str, list]]) -> tuple[str, list[tuple]]:
    """The root over (digest, rows below) nodes, and every row with its siblings."""
    paths = {row: [] for _, rows in nodes for row in rows}
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 2):
            pair = nodes[i : i + 2]
            if len(pair) == 2:
                for own, other in (pair, pair[::-1]):
                    for row in own[1]:
                        paths[row].append(other[0])
            above.append((_sha("".join(d for d, _ in pair)), [r for _, rows in pair for r in rows]))
        nodes = above
    return nodes[0][0], paths


def _plain_manifest(rows: list[tuple]) -> dict[int, tuple]:
    def leaf(row):
        return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups: dict = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    found, tops = {}, []
    for name in sorted(groups, key=lambda n: (n is not None, (n or "").encode())):
        root, paths = _tree([(leaf(r), [r[0]]) for r in groups[name]])
        tops.append((root, [name]))
        found |= {r[0]: (leaf(r), root, paths[r[0]]) for r in groups[name]}
    root, above = _tree(tops)
    names = {r[0]: r[1] for r in rows}
    return {doc: (own, sub, root, _sha("".join([*path, *above[names[doc]]]))) for doc, (own, sub, path) in found.items()}


@pytest.mark.parametrize("sizes", [{"en": 9001, None: 1, "": 2, "é": 16, "de": 4097, "Z": 17}, {"en": 1}, {"en": 5}])
def test_manifest_equals_the_plain_one(spark, sizes):
    rng = random.Random(3)
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i, lang, rng.choice([None, "", f"text é {i}"])) for i, lang in zip(rng.sample(range(10**6), len(langs)), langs, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(4).withColumn("path", F.lit(1))
    leaf = merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    manifest = merkle.merkle_manifest(docs, leaf, F.col("lang"), F.col("doc_id"), ["doc_id"])
    path = F.col("path")
    found = manifest.select("doc_id", "leaf", "group_root", "root", merkle.proof_digest(path), merkle.folded_root(F.col("leaf"), path), merkle.folded_root(F.sha2("leaf", 256), path)).collect()
    assert {r[0]: tuple(r)[1:5] for r in found} == _plain_manifest(rows)
    assert len(found) == len(rows)
    assert all(r[5] == r.root != r[6] for r in found)


def test_repeated_rows_rows_without_id_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "doc_id long, lang string")
    manifest = merkle.merkle_manifest(docs, merkle.row_digest(F.col("doc_id"), F.col("lang")), F.col("lang"), F.col("doc_id"), ["doc_id", "lang"])
    found = manifest.withColumn("again", merkle.folded_root(F.col("leaf"), F.col("path"))).collect()
    assert len(found) == 4 and all(r.again == r.root for r in found)
    nothing = merkle.merkle_manifest(docs.limit(0), F.sha2("lang", 256), F.col("lang"), F.col("doc_id"), ["doc_id"])
    assert nothing.collect() == []
