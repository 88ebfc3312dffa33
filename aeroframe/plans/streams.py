"""Streaming jobs over the landing feed, run until every landed line is processed.

Each call works in a fresh folder under the session's checkpoint folder,
holding the stream's checkpoint and outputs, and returns the final result.
Long-running deployments call the ``start*`` functions of
``aeroframe.streaming`` with fixed folders and a processing-time trigger
instead; restarting such a query with the same folders resumes it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aeroframe.plans import inputs
from aeroframe.plans.destination_report import DEFAULT_END, DEFAULT_START
from aeroframe.session import job_folder, use_utc, work_root
from aeroframe.sources.tables import table_path
from aeroframe.streaming import flatten, monitoring, report, state


def _workspace(spark: SparkSession, name: str) -> tuple[str, str]:
    root = job_folder(os.path.join(work_root(use_utc(spark)), "streams"), name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def flatten_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rows of every landing line, landed by the flattening stream."""
    out, checkpoint = _workspace(spark, "flatten_feed")
    return flatten.run(spark, table_path(folder, "booking_feed"), out, checkpoint)


def destination_report_stream(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The destination report maintained by the report stream."""
    out, checkpoint = _workspace(spark, "destination_report")
    return report.run(spark, table_path(folder, "booking_feed"), inputs.airports(spark, folder), out, checkpoint, start, end)


def hourly_envelopes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes and late lines per event hour from the feed stream."""
    out, checkpoint = _workspace(spark, "hourly_envelopes")
    return monitoring.run_hourly(spark, table_path(folder, "booking_feed"), out, checkpoint)


def feed_quality_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file landing quality maintained by a stateful stream."""
    out, checkpoint = _workspace(spark, "feed_quality")
    return monitoring.run_quality(spark, table_path(folder, "booking_feed"), out, checkpoint)


def latest_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-record current state: landed envelopes upserted by the feed stream."""
    out, checkpoint = _workspace(spark, "latest_state")
    return state.run_state(spark, inputs.events(spark, folder), table_path(folder, "booking_feed"), out, checkpoint)


def record_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per booking record from the feed stream."""
    out, checkpoint = _workspace(spark, "record_sessions")
    return state.run_sessions(spark, table_path(folder, "booking_feed"), out, checkpoint)


def closed_record_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions the session stream has closed: they end more than the feed's lateness bound before the latest event seen."""
    out, checkpoint = _workspace(spark, "closed_sessions")
    return state.run_closed_sessions(spark, table_path(folder, "booking_feed"), out, checkpoint)
