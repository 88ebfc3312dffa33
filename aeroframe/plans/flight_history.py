"""Jobs on all bookings, landed and still in the feed: status history, booking curve, traffic, double bookings, passenger lists, rebooked cancellations and lost changes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aeroframe.operators import feed as feed_operators
from aeroframe.operators import flight_history, recapture
from aeroframe.operators import missing_envelopes as gaps
from aeroframe.operators.double_bookings import double_bookings as clashing_seats
from aeroframe.operators.manifest import passenger_manifest as manifest_of
from aeroframe.operators.state import numbered_envelopes
from aeroframe.plans import inputs
from aeroframe.session import job_folder, work_root
from aeroframe.sources.lines import feed_envelopes
from aeroframe.sources.versions import VersionedTable


def all_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered envelopes of the landed events and of the feed."""
    return numbered_envelopes(inputs.events(spark, folder)).unionByName(numbered_envelopes(feed_envelopes(inputs.feed(spark, folder))))


def write_flight_history(spark: SparkSession, folder: str, path: str) -> tuple[DataFrame, dict]:
    """Write the status history as a new version of the table at ``path``; returns it with the first and last event time."""
    times = Observation("event times")
    table = VersionedTable(spark, path)
    table.replace(flight_history.flight_status_history(all_envelopes(spark, folder), times))
    return table.read(), times.get


def _history(spark: SparkSession, folder: str) -> tuple[DataFrame, dict]:
    return write_flight_history(spark, folder, job_folder(os.path.join(work_root(spark), "history"), "flights"))


def flight_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every booked flight's status over time, as dated periods."""
    return _history(spark, folder)[0]


def booking_curve(spark: SparkSession, folder: str, days_before: tuple[int, ...] = flight_history.CURVE_DAYS) -> DataFrame:
    """Confirmed passengers per destination from 180 days before departure to the departure."""
    history, times = _history(spark, folder)
    first, last = (F.lit(times[c]).cast("timestamp") for c in ("first", "last"))
    return flight_history.booking_curve(history, first, last, days_before)


def monthly_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers, passenger-kilometres and mean trip length per operating carrier and month."""
    return flight_history.monthly_traffic(_history(spark, folder)[0], inputs.airports(spark, folder))


def double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed seats that clash with seats of the same passenger in other records."""
    return clashing_seats(all_envelopes(spark, folder))


def write_passenger_manifest(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Replace the manifest table at ``path``; readers find the old one until the new one is complete."""
    table = VersionedTable(spark, path)
    table.replace(manifest_of(all_envelopes(spark, folder)))
    return table.read()


def passenger_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Who holds a confirmed seat on each flight now, for check-in and handling."""
    return write_passenger_manifest(spark, folder, job_folder(os.path.join(work_root(spark), "history"), "manifest"))


def cancellation_recapture(spark: SparkSession, folder: str, window_days: int = recapture.WINDOW_DAYS) -> DataFrame:
    """Cancelled seats per destination, and how many the same passenger booked again around that time."""
    return recapture.cancellation_recapture(_history(spark, folder)[0], all_envelopes(spark, folder), window_days)


def missing_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Booking changes that never arrived readable, as runs of missing envelope numbers."""
    return gaps.missing_envelopes(all_envelopes(spark, folder), feed_operators.quarantine(inputs.feed(spark, folder)))
