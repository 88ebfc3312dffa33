"""Jobs on the envelope history of booking records: latest states, status changes, cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroframe.operators import state
from aeroframe.plans import inputs
from aeroframe.plans.destination_report import DEFAULT_END, DEFAULT_START, report_of


def latest_record_state(spark: SparkSession, folder: str) -> DataFrame:
    """One current state per booking record."""
    return state.latest_record_state(inputs.events(spark, folder))


def latest_segment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current status of every flight of every record."""
    return state.latest_segment_status(inputs.events(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Status transition matrix between successive envelopes of a flight."""
    return state.status_transitions(inputs.events(spark, folder))


def cancellation_by_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Share of confirmed flights that a later envelope cancels, per destination."""
    return state.cancellation_by_destination(inputs.events(spark, folder))


def waitlist_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Share of waitlisted or on-request flights later confirmed, per operating carrier."""
    return state.waitlist_conversion(inputs.events(spark, folder))


def envelope_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of the number of envelopes per record."""
    return state.envelope_activity(inputs.events(spark, folder))


def net_confirmed_report(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The destination report counted on each record's latest envelope only."""
    latest = state.latest_envelopes(inputs.events(spark, folder))
    return report_of(latest, inputs.airports(spark, folder), start, end)
