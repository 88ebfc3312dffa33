"""Booking changes that never arrived readable: gaps in the envelope numbers of a record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.functions.times import parse_record_time
from aeroframe.session import checkpointed

# Where a damaged line still names its envelope; the number may be quoted.
NAMED_ENVELOPE = r'"recordLocator":"([^"\\]+)","envelopNumber":(?:"([0-9]{1,9})"|([0-9]{1,9})),'


def named_envelopes(damaged: DataFrame) -> DataFrame:
    """``locator`` and ``envelope`` of the damaged lines that still name them."""
    found = [F.regexp_extract("line", NAMED_ENVELOPE, group) for group in (1, 2, 3)]
    named = damaged.select(found[0].alias("locator"), F.concat(*found[1:]).try_cast("bigint").alias("envelope"))
    return named.where((F.col("locator") != "") & F.col("envelope").isNotNull())


def missing_envelopes(envelopes: DataFrame, damaged: DataFrame) -> DataFrame:
    """Runs of numbers that no readable envelope of a record has, up to the highest number known.

    ``damaged`` has the lines that can't be read, as ``line``. ``damaged_lines`` counts those that name
    a number of the run, ``next_event_time`` is the time of the envelope after it, and
    ``predates_data`` tells that a record's first numbers are missing because it is older than the data.

    Only numbers that occur are sorted, never all that could: a run ends at the
    first readable number after it.
    """
    readable = envelopes.select("locator", "envelope", F.col("event_time").alias("time"), parse_record_time(F.col("tr.creationDate")).alias("created"), F.lit(True).alias("readable"))
    rows = readable.unionByName(named_envelopes(damaged).withColumn("readable", F.lit(False)), allowMissingColumns=True)
    known = checkpointed(
        rows.groupBy("locator", "envelope").agg(F.min("time").alias("time"), F.min("created").alias("created"), F.max("readable").alias("readable"), F.count_if(~F.col("readable")).alias("damaged"))
    )
    record = Window.partitionBy("locator")
    smaller = record.orderBy("envelope").rowsBetween(Window.unboundedPreceding, -1)
    last_read = F.max(F.when(F.col("readable"), F.col("envelope"))).over(smaller)
    placed = known.select("*", F.greatest(last_read, F.lit(0)).alias("before"), F.min("created").over(record).alias("record_created"))
    # Numbers below 1 can say when a record was created but are part of no run.
    runs = placed.where("envelope > 0").groupBy("locator", "before").agg(
        F.min(F.when(F.col("readable"), F.struct("envelope", "time"))).alias("next"),
        F.max("envelope").alias("highest"),
        F.coalesce(F.sum(F.when(~F.col("readable"), F.col("damaged"))), F.lit(0)).alias("damaged_lines"),
        F.min("record_created").alias("record_created"),
    )
    last_missing = F.coalesce(F.col("next.envelope") - 1, F.col("highest"))
    older = (F.col("before") == 0) & (F.col("record_created") < known.agg(F.min("time")).scalar())
    return runs.where(last_missing > F.col("before")).select(
        F.col("locator").alias("record_locator"),
        (F.col("before") + 1).alias("first_missing"),
        last_missing.alias("last_missing"),
        "damaged_lines",
        F.col("next.time").alias("next_event_time"),
        F.coalesce(older, F.lit(False)).alias("predates_data"),
    )
