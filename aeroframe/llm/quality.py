"""Document quality from the text and from the site it stands on.

A logistic classifier judges each text. Sites differ in how much good text
they hold, so the classifier's evidence is combined with the site's record:
the mean quality of a path within a host is shrunk towards that of its host, and
the host's towards that of all documents, the more so the fewer documents it
has. How strongly follows from how much sites differ beyond chance (empirical
Bayes), and all of it comes from grouped sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.ragged import as_bytes, chunks
from aeroframe.llm.repeats import Prefixes
from aeroframe.llm.storage import map_batches, saved
from aeroframe.llm.word_repeats import spaced

# Labelled texts that the classifier learns from, at most.
TRAINING_TEXTS = 5000
KINDS = ("letters", "capitals", "digits", "stops", "signs")
KIND = np.full(256, 4, np.uint8)
KIND[[32, *range(9, 14)]] = 5
KIND[[ord(c) for c in ".,;:'\"-?()"]] = 3
KIND[ord("0") : ord("9") + 1] = 2
KIND[ord("A") : ord("Z") + 1] = 1
KIND[ord("a") : ord("z") + 1] = 0
KIND[0x80:] = 0
LEAST, MOST = 1e-4, 1 - 1e-4


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of character kinds, words that repeat the one before, distinct words, and sizes of texts and words."""
    n = len(offsets) - 1
    rows = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.bincount(rows * 6 + KIND[data], minlength=6 * n).reshape(n, 6)[:, :5]
    text, starts, ends, owner = spaced(data, offsets)
    words = np.bincount(owner, minlength=n)
    hashes = Prefixes(text).of(starts, ends)
    again = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    order = np.lexsort((hashes, owner))
    fresh = np.concatenate([[True], (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])])[: len(order)]
    distinct = np.bincount(owner[order][fresh], minlength=n)
    signs = np.bincount(owner, KIND[text[ends - 1]] == 4, minlength=n) if len(owner) else np.zeros(n)
    size, many = np.maximum(counts.sum(axis=1), 1), np.maximum(words, 1)
    shares = [*(counts / size[:, None]).T, again / many, signs / many, distinct / many, np.log1p(words), size / many]
    return np.stack(shares, axis=1)


def _expand(x: np.ndarray) -> np.ndarray:
    """Each feature, its square root and a constant, so that a trace and a lot of something weigh differently."""
    return np.concatenate([x, np.sqrt(x), np.ones((len(x), 1))], axis=1)


def learn_quality(texts: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Fit a logistic classifier on at most ``limit`` labelled texts; None without labels of both kinds."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = as_bytes(batch.column(0))
            for a, b in chunks(offsets):
                x = text_features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64())), batch.column(1).slice(a, b - a)], ["x", "y"])

    # At most ``limit`` rows.
    rows = texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("double"))
    found = map_batches(rows, run, "x array<double>, y double").toPandas()
    if found["y"].nunique() < 2:
        return None
    x, y = _expand(np.stack(found["x"].to_numpy())), (found["y"].to_numpy() > 0).astype(float)
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    middle[-1], spread[-1] = 0, 1
    x = (x - middle) / spread
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = x.T @ (x * (p * (1 - p))[:, None]) + np.eye(len(weights))
        weights += np.linalg.solve(bend, x.T @ (y - p) - weights)
    return weights, middle, spread


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(total: Column, n: Column, prior: Column, strength: float) -> Column:
    """The posterior mean of ``n`` documents whose quality adds up to ``total``; the prior counts as ``strength`` documents."""
    return (total + strength * prior) / (n + strength)


def prior_strength(groups: DataFrame, prior: str) -> float:
    """How many documents the mean ``prior`` of the level above counts as, given each group's documents ``n`` and their quality ``total``.

    As many as the variance within groups is larger than the variance between
    them, and one at least.
    """
    mean = F.col("total") / F.col("n")
    within = F.sum(F.col("n") * F.col(prior) * (1 - F.col(prior))) / F.sum("n")
    beyond = F.sum(F.col("n") * F.pow(mean - F.col(prior), 2)) - F.count("*") * within
    size = F.sum("n") - F.sum(F.pow("n", F.lit(2))) / F.sum("n")
    row = groups.agg(within.alias("within"), (beyond / F.greatest(size, F.lit(1.0))).alias("between")).first()
    return min(max((row["within"] or 0.0) / max(row["between"] or 0.0, 1e-6), 1.0), 1e6)


def score_quality(pages: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> DataFrame:
    """Judge every whole text: ``doc_id``, ``text_quality``, ``site_quality``, ``quality`` (all 0 to 1) and ``keep``.

    ``pages`` has ``doc_id``, ``text``, ``host`` and ``path``; ``labels`` has
    ``doc_id`` and ``quality``, 0 or 1. ``quality`` is the classifier's
    probability with the site's posterior mean as prior in place of the overall
    mean, and ``keep`` says whether it is 0.5 or more. The site's mean is that of
    its other documents, so that no text counts twice.

    Null and empty texts have quality 0 and say nothing about their site. A
    null host or path is a site of its own. Rows with the same ``doc_id`` are
    judged one by one. Without labels of both kinds every text counts as good.
    """
    model = learn_quality(pages, labels, limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = as_bytes(batch.column(3))
            found = [np.zeros(0)]
            for a, b in chunks(offsets):
                limits = offsets[a : b + 1] - offsets[a]
                p = np.ones(b - a)
                if model:
                    weights, middle, spread = model
                    x = (_expand(text_features(data[offsets[a] : offsets[b]], limits)) - middle) / spread
                    p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
                found.append(np.where(np.diff(limits) > 0, np.clip(p, LEAST, MOST), 0))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.concatenate(found))], ["doc_id", "host", "path", "p"])

    columns = [F.col("doc_id").cast("long"), F.col("host").cast("string"), F.col("path").cast("string"), "text"]
    judged = saved(map_batches(pages.select(*columns), run, "doc_id long, host string, path string, p double"), "text-quality")
    paths = judged.where("p > 0").groupBy("host", "path").agg(F.count("*").cast("double").alias("n"), F.sum("p").alias("total"))
    paths = saved(paths, "path-quality")
    overall = paths.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    sums = [F.sum("n").alias("host_n"), F.sum("total").alias("host_total")]
    hosts = saved(paths.groupBy(F.col("host").alias("site")).agg(*sums), "host-quality")
    of_host = prior_strength(hosts.select(F.col("host_n").alias("n"), F.col("host_total").alias("total"), F.lit(overall).alias("overall")), "overall")
    sites = paths.join(hosts, F.col("host").eqNullSafe(F.col("site"))).drop("host").withColumnRenamed("path", "part")
    sites = saved(sites, "site-quality")
    of_path = prior_strength(sites.withColumn("host_mean", _shrunk(F.col("host_total"), F.col("host_n"), F.lit(overall), of_host)), "host_mean")

    joined = judged.join(sites, F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("part")), "left")
    # A document without text is not part of its site's sums.
    itself = F.when(F.col("p") > 0, 1).otherwise(0)
    host_mean = _shrunk(F.col("host_total") - F.col("p"), F.col("host_n") - itself, F.lit(overall), of_host)
    others = _shrunk(F.col("total") - F.col("p"), F.col("n") - itself, host_mean, of_path)
    site = F.greatest(F.lit(LEAST), F.least(F.lit(MOST), F.coalesce(others, F.lit(overall))))
    odds = _logit(F.col("p")) + _logit(site) - _logit(F.lit(min(max(overall, LEAST), MOST)))
    quality = F.when(F.col("p") > 0, 1 / (1 + F.exp(-odds))).otherwise(0.0)
    return joined.select("doc_id", F.col("p").alias("text_quality"), site.alias("site_quality"), quality.alias("quality"), (quality >= 0.5).alias("keep"))
