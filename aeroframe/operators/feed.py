"""Landing-feed operators: counts, quarantine, unknown fields, redeliveries and lateness.

A landing line is one JSON text. Lines that are not a single JSON object are
corrupt; the others are envelopes in the booking layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe import schemas
from aeroframe.functions.times import parse_event_time
from aeroframe.sources.lines import is_json_object, parse_lines

TR = schemas.TRAVEL_RECORD_PATH


def _list_size(col: Column) -> Column:
    return F.greatest(F.coalesce(F.size(col), F.lit(0)), F.lit(0)).cast("long")


def count_events(lines: DataFrame) -> DataFrame:
    """One row: lines, corrupt lines, envelopes, and the flat rows the envelopes expand to."""
    parsed = parse_lines(lines)
    fan_out = _list_size(F.col(f"{TR}.passengersList")) * _list_size(F.col(f"{TR}.productsList"))
    return parsed.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("is_corrupt").alias("corrupt_records"),
        F.count_if(~F.col("is_corrupt")).alias("envelopes"),
        F.coalesce(F.sum(F.when(~F.col("is_corrupt"), fan_out)), F.lit(0)).cast("long").alias("flat_rows"),
    )


def quarantine(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that are not single JSON objects, unchanged."""
    return lines.where(~is_json_object(line_col))


def _key_paths(kind: T.DataType, at: str = "") -> list[str]:
    """The paths of all object keys of a read schema; ``[]`` stands for the entries of a list."""
    if isinstance(kind, T.ArrayType):
        return _key_paths(kind.elementType, f"{at}[]")
    if not isinstance(kind, T.StructType):
        return []
    paths = [(f"{at}.{f.name}" if at else f.name, f.dataType) for f in kind.fields]
    return [p for path, inner in paths for p in (path, *_key_paths(inner, path))]


KNOWN_PATHS = _key_paths(schemas.BOOKING_EVENT)
# No path above goes through more objects than this.
OBJECT_LEVELS = 1 + max(path.count(".") + 1 for path in KNOWN_PATHS)

_NODES = "array<struct<path:string,known:boolean,value:variant>>"


def _inside(node: Column) -> Column:
    """The values of an object or a list, with their paths; anything else holds none."""
    path, value = node.getField("path"), node.getField("value")
    members = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    items = F.try_variant_get(value, "$", "array<variant>")

    def member(entry: Column) -> Column:
        key = entry.getField("key")
        at = F.when(path == "", key).otherwise(F.concat(path, F.lit("."), key))
        # A key with a dot or a bracket in it can look like a path of the layout.
        known = at.isin(KNOWN_PATHS) & ~key.rlike(r"[.\[]")
        return F.struct(at.alias("path"), known.alias("known"), entry.getField("value").alias("value"))

    entry_path = F.concat(path, F.lit("[]"))
    listed = F.transform(items, lambda v: F.struct(entry_path.alias("path"), F.lit(True).alias("known"), v.alias("value")))
    return F.coalesce(F.transform(members, member), listed, F.array().cast(_NODES))


def unknown_paths(line: Column) -> Column:
    """Paths of the outermost object keys of a JSON text that the envelope layout does not know, each once.

    Values are opened level by level, as Variants. A level leads into an object
    that the layout knows or into a list, so there are at most as many levels as
    the layout has objects and the text has opening brackets.
    """
    levels = F.length(line) - F.length(F.replace(line, F.lit("["), F.lit(""))) + OBJECT_LEVELS
    root = F.array(F.struct(F.lit("").alias("path"), F.lit(True).alias("known"), F.try_parse_json(line).alias("value")))
    start = F.struct(F.array().cast("array<string>").alias("found"), root.cast(_NODES).alias("open"))

    def sorted_out(found: Column, nodes: Column) -> Column:
        unknown = F.transform(F.filter(nodes, lambda n: ~n.getField("known")), lambda n: n.getField("path"))
        return F.struct(F.array_union(found, unknown).alias("found"), F.filter(nodes, lambda n: n.getField("known")).alias("open"))

    def next_level(state: Column, _: Column) -> Column:
        nodes = F.flatten(F.transform(state.getField("open"), _inside))
        return F.element_at(F.transform(F.array(nodes), lambda n: sorted_out(state.getField("found"), n)), 1)

    return F.aggregate(F.sequence(F.lit(1), levels), start, next_level, lambda state: state.getField("found"))


def schema_drift(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Paths of object keys the envelope layout does not know, with the number of lines holding each.

    Only the outermost unknown key of a path is reported. Keys are found at any
    depth, also where an object stands in place of a text or a list. Where an
    object repeats a key, its last value counts, as when envelopes are read; the
    session setting that allows such objects stays set.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    found = lines.where(is_json_object(line_col)).select(F.explode(unknown_paths(F.col(line_col))).alias("path"))
    return found.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))


def envelope_ids(envelopes: DataFrame) -> DataFrame:
    """``record_locator`` and ``envelop_number`` texts of envelopes, both non-NULL."""
    return (
        envelopes.withColumn("record_locator", F.col(f"{TR}.recordLocator"))
        .withColumn("envelop_number", F.col(f"{TR}.envelopNumber"))
        .where(F.col("record_locator").isNotNull() & F.col("envelop_number").isNotNull())
    )


def redeliveries(feed_envelopes: DataFrame, events: DataFrame) -> DataFrame:
    """Feed lines whose envelope identity is already landed or came in an earlier feed line."""
    ids = envelope_ids(feed_envelopes).select("line_id", "record_locator", "envelop_number")
    first = ids.groupBy("record_locator", "envelop_number").agg(F.min("line_id").alias("first_line_id"))
    landed = (
        envelope_ids(events)
        .select("record_locator", "envelop_number")
        .distinct()
        .withColumn("already_landed", F.lit(True))
    )
    joined = ids.join(first, ["record_locator", "envelop_number"]).join(landed, ["record_locator", "envelop_number"], "left")
    flagged = joined.withColumn("already_landed", F.coalesce("already_landed", F.lit(False)))
    return flagged.where(F.col("already_landed") | (F.col("line_id") > F.col("first_line_id"))).select(
        "line_id", "record_locator", "envelop_number", "already_landed", "first_line_id"
    )


def arrival_lateness(lines: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC arrival day: lines, lines with an event time, late lines and the largest delay in seconds."""
    parsed = parse_lines(lines, keep=["arrived_at"])
    event_time = F.when(~F.col("is_corrupt"), parse_event_time(F.col("timestamp")))
    delays = parsed.select(
        F.to_date("arrived_at").alias("arrival_day"),
        (F.unix_micros("arrived_at") - F.unix_micros(event_time)).alias("delay_micros"),
    )
    timed = F.col("delay_micros").isNotNull()
    return delays.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(timed).alias("timed_lines"),
        F.count_if(timed & (F.col("delay_micros") > late_after_seconds * 1_000_000)).alias("late_lines"),
        F.max(F.floor(F.col("delay_micros") / 1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def new_envelopes(feed_envelopes: DataFrame, events: DataFrame) -> DataFrame:
    """One row per envelope identity of the feed not yet landed, from its lowest line.

    Carries the whole envelope (``timestamp``, ``event``) for appending to the
    events table, besides the identity and the line's arrival data.
    """
    ids = envelope_ids(feed_envelopes)
    first = ids.groupBy("record_locator", "envelop_number").agg(
        F.min_by(F.struct("line_id", "arrived_at", "timestamp", "event"), F.col("line_id")).alias("first")
    )
    landed = envelope_ids(events).select("record_locator", "envelop_number")
    fresh = first.join(landed, ["record_locator", "envelop_number"], "left_anti")
    return fresh.select(
        "record_locator",
        "envelop_number",
        F.col("first.line_id").alias("line_id"),
        F.col("first.arrived_at").alias("arrived_at"),
        parse_event_time(F.col("first.timestamp")).alias("event_time"),
        F.col("first.timestamp").alias("timestamp"),
        F.col("first.event").alias("event"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be landed: not a JSON object, or without record locator or envelope number."""
    parsed = parse_lines(lines, keep=lines.columns)
    bad = F.col("is_corrupt") | F.col(f"{TR}.recordLocator").isNull() | F.col(f"{TR}.envelopNumber").isNull()
    return parsed.where(bad).select(*lines.columns)
