"""Graph algorithms as iterated DataFrame joins and aggregations.

Graphs here are edge tables. Each round is a join of the current labels or
ranks with the edges followed by a grouped aggregation; rounds are
checkpointed to the session's checkpoint folder, which cuts the lineage and
lets a lost executor recompute from the last round instead of the start.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe.session import work_root

# Damping factor of PageRank.
DAMPING = 0.85
# Largest rank table sent to every task, and what a row of it takes at most.
MAX_BROADCAST_BYTES = 64 << 20
# A key with a larger share of all rows would make one task much longer than the others.
HEAVY_SHARE = 0.001
# So many rows never do.
LIGHT_ROWS = 1000
ROW_BYTES = 100


def _materialise(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint; the rows are cached first so they are computed once."""
    work_root(df.sparkSession)
    cached = df.persist()
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def weighted_pagerank(edges: DataFrame, damping: float = DAMPING, tolerance: float = 1e-9, rounds_per_job: int = 10) -> DataFrame:
    """PageRank over weighted directed edges ``src``, ``dst``, ``w``.

    Rank flows along out-edges in proportion to their weight; the rank of
    nodes without out-edges is spread evenly over all nodes, as is the
    teleport share ``1 - damping``. With both spread evenly, PageRank is the
    normalised solution of ``x = (1 - d) / N + d M x`` where ``M`` leaves out
    the nodes without out-edges, so a round needs no global total: the result
    is normalised once at the end.

    Every round shrinks the distance to the solution by ``damping``, so the
    number of rounds follows from ``tolerance``. They are chained lazily
    ``rounds_per_job`` at a time, run as one job and checkpointed. Returns
    ``node``, ``rank``.
    """
    edges = edges.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    nodes = _materialise(edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    moves = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    # A zero self-move per node makes every node a target, so each round is one grouped sum.
    stays = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    transitions = _materialise(moves.unionByName(stays).repartition(partitions, "dst"))
    # Spark cannot estimate the size of checkpointed ranks; a name and a number take under a hundred bytes.
    spread = F.broadcast if n * ROW_BYTES <= MAX_BROADCAST_BYTES else (lambda df: df)
    teleport = (1.0 - damping) / n
    x = _materialise(nodes.select("node", F.lit(1.0 / n).alias("x")))
    rounds = math.ceil(math.log(tolerance / 2) / math.log(damping))
    for done in range(0, rounds, rounds_per_job):
        for _ in range(min(rounds_per_job, rounds - done)):
            x = transitions.join(spread(x.withColumnRenamed("node", "src")), "src").groupBy(F.col("dst").alias("node")).agg(
                (teleport + damping * F.sum(F.col("x") * F.col("p"))).alias("x")
            )
        x = _materialise(x)
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))


def hop_distances(edges: DataFrame, source: str) -> DataFrame:
    """Fewest directed hops from ``source`` to every reachable node (breadth-first, one join per level)."""
    links = _materialise(edges.select("src", "dst").distinct())
    present = links.where((F.col("src") == source) | (F.col("dst") == source)).limit(1).count() > 0
    spark = edges.sparkSession
    if not present:
        return spark.createDataFrame([], "airport string, hops int")
    visited = _materialise(spark.range(1).select(F.lit(source).alias("airport"), F.lit(0).alias("hops")))
    frontier = visited
    for level in count(1):
        reached = frontier.join(links, frontier["airport"] == links["src"]).select(F.col("dst").alias("airport")).distinct()
        fresh = _materialise(reached.join(visited, "airport", "left_anti").withColumn("hops", F.lit(level)))
        if fresh.isEmpty():
            break
        visited = _materialise(visited.unionByName(fresh))
        frontier = fresh
    return visited


def _heavy_keys(rows: DataFrame, key: str, total: int) -> list:
    """The values of ``key`` with more than a thousandth of the ``total`` rows; there are fewer than a thousand."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return [row[0] for row in counts.where(F.col("n") > max(total * HEAVY_SHARE, LIGHT_ROWS)).collect()]


def _looked_up(rows: DataFrame, key: str, labels: DataFrame, heavy: list) -> DataFrame:
    """Add the ``found`` label of ``key`` to every row.

    Rows with a ``heavy`` key stay where they are and get its label by
    broadcast; only the others are shuffled to meet theirs, so no key fills a task.
    """
    table = labels.select(F.col("id").alias(key), F.col("label").alias("found"))
    if not heavy:
        return rows.join(table, key)
    is_heavy = F.col(key).isin(heavy)
    return rows.where(is_heavy).join(F.broadcast(table.where(is_heavy)), key).unionByName(rows.where(~is_heavy).join(table.where(~is_heavy), key))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node ``id`` with the smallest id of its connected component.

    Undirected ``src``-``dst`` edges between ``nodes``. Texts are first numbered
    in their order, so that the rounds move numbers only and each text is
    looked up once at the end.
    """
    if not isinstance(nodes.schema["id"].dataType, T.StringType):
        return _smallest_labels(nodes, edges)
    names = _materialise(nodes.select("id").distinct().orderBy("id").withColumn("number", F.monotonically_increasing_id()))
    ends = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    for end in ("src", "dst"):
        ends = ends.join(names.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("number", end)
    ends = _materialise(ends.distinct())
    linked = ends.select(F.explode(F.array("src", "dst")).alias("number")).distinct().withColumnRenamed("number", "id")
    labels = _smallest_labels(linked, ends)
    # A node without an edge is its own component.
    found = names.join(labels.withColumnRenamed("id", "number"), "number", "left").select("id", F.coalesce("label", "number").alias("label"))
    heavy = _heavy_keys(found, "label", names.count())
    return _looked_up(found, "label", names.select(F.col("number").alias("id"), F.col("id").alias("label")), heavy).select("id", F.col("found").alias("label"))


def _smallest_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The smallest id of every node's component.

    In each round a node first takes its label's label, which shortens long
    chains, and then the smallest label among itself and its neighbours. Minima
    are combined before the shuffle, and labels of large components and of
    nodes with very many edges are looked up by broadcast, so half of all nodes
    may share one.
    """
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = _materialise(both.where(F.col("src") != F.col("dst")).distinct())
    hubs = _heavy_keys(both, "src", both.count())
    labels = _materialise(nodes.select(F.col("id"), F.col("id").alias("label")).distinct())
    total = labels.count()
    while True:
        jumped = _looked_up(labels, "label", labels, _heavy_keys(labels, "label", total)).select("id", F.col("found").alias("label"), F.col("label").alias("old"))
        offered = _looked_up(both, "src", jumped.drop("old"), hubs).select(F.col("dst").alias("id"), F.col("found").alias("label"), F.lit(None).alias("old"))
        # The old label comes along, so a change shows without another join.
        best = _materialise(jumped.unionByName(offered).groupBy("id").agg(F.min("label").alias("label"), F.max("old").alias("old")))
        labels = best.drop("old")
        if best.where(F.col("label") != F.col("old")).isEmpty():
            return labels
