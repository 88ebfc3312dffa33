"""Languages and quality on held-out texts, and exact search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from aeroframe.llm import language, quality, queries, top_k


def test_languages_of_held_out_texts(spark, small_folder):
    found = queries.document_languages(spark, small_folder)
    known = spark.read.parquet(f"{small_folder}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right >= 0.95
    odd = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "12 %%", 1)], "doc_id long, text string, score int")
    assert {(r.lang_pred, r.score) for r in language.predict_languages(odd, None).collect()} == {("und", 0.0)}


def test_quality_of_unseen_texts(spark, small_folder):
    documents = spark.read.parquet(f"{small_folder}/documents.parquet").select("doc_id", "text", F.col("source").alias("host"), F.lit(None).cast("string").alias("path"))
    labels = spark.read.parquet(f"{small_folder}/labels.parquet")
    seen = F.col("doc_id") % 4 != 0
    found = quality.score_quality(documents, labels.where(seen)).join(labels.where(~seen).select("doc_id", F.col("quality").alias("truth")), "doc_id")
    assert found.agg(F.avg((F.col("keep") == (F.col("truth") == 1)).cast("double"))).first()[0] >= 0.85


def test_sites_are_judged_by_their_other_documents(spark):
    """Every document's site quality against plain sums over all others; sites and labels are made up."""
    good, bad = "The river was calm and the boats came home before night. " * 3, "x9 $$ x9 $$ BUY x9 ## "
    sites = [("a", "news", 6, 1), ("a", "forum", 1, 5), ("b", None, 2, 2), (None, "news", 1, 0), ("c", "one", 0, 1)]
    rows = [(host, path, text + str(i)) for host, path, n, m in sites for text, times in ((good, n), (bad, m)) for i in range(times)]
    rows += [("a", "news", None), ("a", "news", ""), ("d", "empty", None), ("a", "forum", bad + "0")]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, host string, path string, text string")
    labels = spark.createDataFrame([(i, int(row[2].startswith("The"))) for i, row in enumerate(rows) if row[2] and i % 3], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.score_quality(pages, labels).collect()}
    scores = {i: found[i].text_quality for i in found}
    assert all(scores[i] == 0 for i, row in enumerate(rows) if not row[2])
    known = {i: row[:2] for i, row in enumerate(rows) if row[2]}
    overall = sum(scores.values()) / len(known)

    def mean(others, prior, strength):
        return (sum(scores[i] for i in others) + strength * prior) / (len(others) + strength)

    def strength(groups):
        """Variance within groups over that between them; ``groups`` are members with their prior."""
        n = np.array([len(g) for g, _ in groups], float)
        prior = np.array([p for _, p in groups])
        means = np.array([sum(scores[i] for i in g) / len(g) for g, _ in groups])
        within = (n * prior * (1 - prior)).sum() / n.sum()
        between = ((n * (means - prior) ** 2).sum() - len(n) * within) / max(n.sum() - (n**2).sum() / n.sum(), 1)
        return min(max(within / max(between, 1e-6), 1), 1e6)

    of_host = {site[0]: [i for i in known if known[i][0] == site[0]] for site in known.values()}
    of_site = {site: [i for i in known if known[i] == site] for site in known.values()}
    upper = strength([(group, overall) for group in of_host.values()])
    lower = strength([(group, mean(of_host[site[0]], overall, upper)) for site, group in of_site.items()])
    for i, (host, path, _) in enumerate(rows):
        others = [[j for j in group.get(key, []) if j != i] for group, key in ((of_host, host), (of_site, (host, path)))]
        expected = mean(others[1], mean(others[0], overall, upper), lower) if (host, path) in of_site else overall
        assert abs(found[i].site_quality - min(max(expected, 1e-4), 1 - 1e-4)) < 1e-9


def test_quality_without_labels_or_rows(spark):
    pages = spark.createDataFrame([(1, "some words", None, None), (2, None, None, None)], "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.keep for r in quality.score_quality(pages, labels).collect()} == {1: True, 2: False}
    assert quality.score_quality(pages.limit(0), labels).count() == 0


def test_lists_are_read_only_as_far_as_needed():
    """Queries near one of many far apart groups are done early; later queries start at that depth."""
    rng = np.random.default_rng(5)
    centres = rng.integers(-900, 900, (100, 4))
    rows = (centres[rng.integers(0, 100, 4000)] + rng.integers(-3, 4, (4000, 4))).astype(float)
    queries = rows[:200] * 2
    found, depth = top_k._read_lists(queries, np.arange(200), rows, np.sort(rows, axis=0), np.arange(4000), 5, 125)
    assert depth < 4000
    scores = queries @ rows.T
    scores[np.arange(200), np.arange(200)] = -np.inf
    for number, names, values in found:
        best = np.lexsort((np.arange(4000), -scores[number[0]]))[:5]
        assert names.tolist() == best.tolist() and values.tolist() == scores[number[0], best].tolist()
    again = top_k.best_of_block(queries, np.arange(200), rows, np.arange(4000), 5, together=64)
    assert [[x.tolist() for x in a] for a in again] == [[x.tolist() for x in a] for a in found]


def test_top_k_of_few_rows_and_none(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [2, 2]), (3, [5])], "vec_id long, vector array<long>")
    found = top_k.exact_top_k(table, F.col("vec_id") > 0, 5).collect()
    assert {tuple(r) for r in found} == {(1, 1, 2, 6), (2, 1, 1, 6)}
    assert top_k.exact_top_k(table.limit(0), F.col("vec_id") > 0, 5).count() == 0


def test_exact_top_k(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 10, (300, 6))
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), "x"), (900, None, "x"), (901, [1, None, 2, 3, 4, 5], "x"), (None, [1] * 6, "x")]
    found = top_k.exact_top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>, rank string"), F.col("vec_id") % 50 == 0, 5)
    scores = vectors @ vectors.T
    want = set()
    for q in range(0, 300, 50):
        near = [i for i in np.lexsort((np.arange(300), -scores[q])) if i != q][:5]
        want |= {(q, r + 1, int(i), int(scores[q, i])) for r, i in enumerate(near)}
    assert {tuple(r) for r in found.select("query_id", "rank", "vec_id", "score").collect()} == want
