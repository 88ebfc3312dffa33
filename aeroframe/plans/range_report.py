"""The report for any range of days, from stored daily summaries.

``add_summaries`` runs once for each set of new envelopes; ``any_range`` answers
from what it stored, in the time it takes to merge one small row per day and destination.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.operators.daily_summaries import range_report, summarise_days
from aeroframe.operators.filters import CARRIER_PREFIX, CONFIRMED, DUTCH_ORIGINS, carrier_starts_with, origin_in, status_is
from aeroframe.operators.flatten import flatten_bookings
from aeroframe.operators.quality import age_stats
from aeroframe.plans import inputs
from aeroframe.plans.bookings import SELECTION_END, SELECTION_START
from aeroframe.plans.destination_report import REPORT_COLUMNS
from aeroframe.session import job_folder, work_root


def add_summaries(events: DataFrame, path: str, load: str) -> None:
    """Summarise the envelopes of ``events`` by day and add them to the summaries at ``path``.

    ``load`` names this set of envelopes, for example by its landing date. Running it
    again replaces the summaries of this load only, so a repeated run changes nothing.
    """
    flat = flatten_bookings(events, columns=REPORT_COLUMNS)
    rows = flat.where(F.col("timestamp").isNotNull() & status_is(CONFIRMED) & carrier_starts_with(CARRIER_PREFIX) & origin_in(DUTCH_ORIGINS))
    for name, summary in (("days", summarise_days(rows)), ("checks", age_stats(events))):
        stored = summary.withColumn("load", F.lit(load)).write.partitionBy("load")
        stored.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(os.path.join(path, name))


def any_range(spark: SparkSession, path: str, start: str = SELECTION_START, end: str = SELECTION_END) -> DataFrame:
    """The report of a range of event days from the summaries at ``path``; no booking is read."""
    days, checks = (spark.read.parquet(os.path.join(path, name)) for name in ("days", "checks"))
    return range_report(days, checks, start, end)


def any_range_report(spark: SparkSession, folder: str, start: str = SELECTION_START, end: str = SELECTION_END) -> DataFrame:
    """Summarise all landed bookings by day, then answer one range from the summaries."""
    path = job_folder(os.path.join(work_root(spark), "summaries"), "daily")
    add_summaries(inputs.events(spark, folder), path, "landed")
    return any_range(spark, path, start, end)
