"""A Merkle manifest: one digest for a whole dataset, and a proof for every row that it is part of it.

Rows are numbered within their group, and the hexadecimal digits of the number
say where a row hangs in the tree. Grouping by all digits but the last
gathers up to sixteen neighbours in one row, four levels of the tree; the next
grouping gathers sixteen of these, with what they hold nested inside. Three
digits make a block of 4096 rows. Blocks are rows of the next, much smaller table, and
so on until a group is one block. On the way back a block gets the proof
of its place, and one nested transform hands every row in it the whole path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.storage import saved, shuffle_partitions

# Levels of the tree under one digit, and digits in a block: 16 neighbours a digit, 4096 rows a block.
DIGIT_BITS, DIGITS = 4, 3
BLOCK_BITS = DIGIT_BITS * DIGITS
# monotonically_increasing_id has the partition above these bits and the row within it below.
ROW_BITS = 33


def row_digest(*values: Column) -> Column:
    """SHA-256 (hexadecimal) of the values of a row, each with its length in bytes, so that no two rows read the same."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a row's digest gives with the siblings on its ``path``."""

    def up(digest: Column, step: Column) -> Column:
        sibling = F.coalesce(step.getField("sibling"), F.lit(""))
        return F.sha2(F.when(step.getField("before"), F.concat(sibling, digest)).otherwise(F.concat(digest, sibling)), 256)

    return F.aggregate(path, leaf, up)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on ``path``, from the row up to the root."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: step.getField("sibling"))), 256)


def _numbered(nodes: DataFrame) -> DataFrame:
    """Add ``rank`` (from 0, by ``place``) and ``height``, the levels of the tree, within each ``team``.

    Rows are sorted in ranges of even size, and a small table of how many rows
    of a team lie in each range gives the number its ranges start with.
    """
    order = ["team", "place", "digest"]
    ranges = nodes.repartitionByRange(shuffle_partitions(nodes), *order).sortWithinPartitions(*order)
    placed = saved(ranges.withColumn("at", F.monotonically_increasing_id()), "sorted-rows")
    placed = placed.withColumn("range", F.shiftright("at", ROW_BITS))
    runs = placed.groupBy("team", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = F.array_sort(F.collect_list(F.struct("range", "first", "rows")))
    teams = runs.groupBy("team").agg(whole.alias("runs")).withColumn("size", F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r.getField("rows")))
    before = F.aggregate(F.slice("runs", 1, F.col("number")), F.lit(0).cast("long"), lambda n, r: n + r.getField("rows"))
    starts = teams.select("team", "runs", "size", F.posexplode("runs").alias("number", "run")).select("team", "run.range", (before - F.col("run.first")).alias("shift"), "size")
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    return placed.join(saved(starts, "row-numbers"), ["team", "range"]).select("team", (F.col("at") + F.col("shift")).alias("rank"), height.alias("height"), "digest", "item")


def _pairs(digests: Column) -> Column:
    """The next level: one digest for each two neighbours, and for a last one alone."""
    first = F.sequence(F.lit(0), F.size(digests) - 1, F.lit(2))
    return F.transform(first, lambda n: F.sha2(F.concat(F.get(digests, n), F.coalesce(F.get(digests, n + 1), F.lit(""))), 256))


def _gathered(nodes: DataFrame, keys: list[str], first_level: int) -> DataFrame:
    """Group up to sixteen neighbours (``digit``) into one node with their common digest.

    Each neighbour in ``items`` keeps what it held and gets its steps up to that digest.
    """
    by_digit = F.array_sort(F.collect_list(F.struct("digit", "digest", "item")), lambda a, b: a.getField("digit") - b.getField("digit"))
    level = nodes.groupBy(*keys).agg(by_digit.alias("items")).withColumn("level0", F.transform("items", lambda n: n.getField("digest")))
    in_use = [F.col("height") > first_level + i for i in range(DIGIT_BITS)]
    for i in range(DIGIT_BITS):
        level = level.withColumn(f"level{i + 1}", F.when(in_use[i], _pairs(F.col(f"level{i}"))).otherwise(F.col(f"level{i}")))

    def steps(digit: Column) -> Column:
        at = [F.shiftright(digit, i) for i in range(DIGIT_BITS)]
        taken = [F.struct(F.get(f"level{i}", at[i].bitwiseXOR(1)).alias("sibling"), (at[i].bitwiseAND(1) == 1).alias("before")) for i in range(DIGIT_BITS)]
        return F.array_compact(F.array(*[F.when(used, step) for used, step in zip(in_use, taken, strict=True)]))

    placed = F.transform("items", lambda n: F.struct(n.getField("item").alias("item"), steps(n.getField("digit")).alias("steps")))
    return level.select(*keys, F.get(f"level{DIGIT_BITS}", F.lit(0)).alias("digest"), placed.alias("item"))


def _blocks(nodes: DataFrame, first_level: int) -> DataFrame:
    """Gather ``nodes`` digit by digit into blocks, with a single shuffle: all groupings are by block and more."""
    digits = [F.shiftright("rank", DIGIT_BITS * i).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int").alias(f"digit{i}") for i in range(DIGITS)]
    rows = nodes.select("team", F.shiftright("rank", BLOCK_BITS).alias("block"), "height", *digits, "digest", "item")
    rows = rows.repartition(shuffle_partitions(nodes), "team", "block")
    for i in range(DIGITS):
        above = [f"digit{j}" for j in range(i + 1, DIGITS)]
        rows = _gathered(rows.withColumnRenamed(f"digit{i}", "digit"), ["team", "block", "height", *above], first_level + i * DIGIT_BITS)
    return rows


def _opened(blocks: DataFrame, places: DataFrame) -> DataFrame:
    """Every item of ``blocks`` with its whole path; ``places`` has that of each block."""

    def opened(items: Column, above: Column, digits: int) -> Column:
        def entry(n: Column) -> Column:
            path = F.concat(n.getField("steps"), above)
            return opened(n.getField("item"), path, digits - 1) if digits > 1 else F.struct(n.getField("item").alias("item"), path.alias("path"))

        found = F.transform(items, entry)
        return F.flatten(found) if digits > 1 else found

    joined = blocks.select("team", "block", F.col("item").alias("items")).join(places, ["team", "block"])
    return joined.select("team", "team_root", "root", F.inline(opened(F.col("items"), F.col("path"), DIGITS)))


def _tree(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks, from the rows up to one block for each team."""
    nodes = _numbered(nodes)
    tables = []
    while True:
        tables.append(saved(_blocks(nodes, len(tables) * BLOCK_BITS), "tree-blocks"))
        if (tables[-1].agg(F.max("block")).first()[0] or 0) == 0:
            return tables
        nodes = tables[-1].select("team", F.col("block").alias("rank"), "height", "digest", F.col("block").alias("item"))


def merkle_manifest(rows: DataFrame, leaf: Column, group: Column, order: Column, keep: list[str]) -> DataFrame:
    """The place of every row in a Merkle tree over all ``rows``.

    ``leaf`` is the digest of a row (see ``row_digest``). The rows of a ``group``
    (a text), in ``order``, form a tree: as long as there is more than one
    node, each two neighbours become the digest of both, and a last one alone the digest of
    itself. The roots of all groups, by the bytes of their name and null first, form
    the tree above in the same way. Returns the columns ``keep``, ``leaf``,
    ``group_root``, ``root`` and ``path``: a list from the row to the root
    with the ``sibling`` (null if there is none) and whether it comes
    ``before``, for ``folded_root`` and ``proof_digest``.

    A null group or order is a value of its own, the smallest. Rows with the
    same order follow their digests; equal ones are all part of the tree. No
    text of a row enters the tree, only its digest, so long texts
    take no more memory than others. An empty table has no rows and no root.
    """
    team = F.coalesce(F.concat(F.lit("+"), group), F.lit(""))
    item = F.struct(*keep, leaf.alias("leaf"))
    # Sorting reads its input twice; what is read is this narrow table and not the whole rows.
    groups = _tree(saved(rows.select(team.alias("team"), order.alias("place"), leaf.alias("digest"), item.alias("item")), "row-digests"))
    # The roots of the groups are the rows of one more tree.
    tops = groups[-1].select(F.lit("").alias("team"), F.col("team").alias("place"), "digest", F.struct("team", "digest").alias("item"))
    crown = _tree(tops)
    no_steps = F.array().cast("array<struct<sibling:string,before:boolean>>")
    places = crown[-1].select("team", "block", F.lit("").alias("team_root"), F.col("digest").alias("root"), no_steps.alias("path"))
    for blocks in reversed(crown):
        places = _places(_opened(blocks, places))
    places = places.select("item.team", F.lit(0).cast("long").alias("block"), F.col("item.digest").alias("team_root"), "root", "path")
    for blocks in reversed(groups):
        places = _places(_opened(blocks, places))
    return places.select("item.*", F.col("team_root").alias("group_root"), "root", "path")


def _places(opened: DataFrame) -> DataFrame:
    """Items that are numbers are the blocks of the table below."""
    return opened.withColumnRenamed("item", "block") if dict(opened.dtypes)["item"] == "bigint" else opened
