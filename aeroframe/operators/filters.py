"""Selection of confirmed departures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.times import EVENT_TIME_PATTERN

# The report's default selection: confirmed seats on flights operated by KL
# carriers out of the three Dutch airports.
CONFIRMED = "CONFIRMED"
CARRIER_PREFIX = "KL"
DUTCH_ORIGINS = ("AMS", "RTM", "EIN")


def midnight(day: str) -> Column:
    """A ``yyyy-MM-dd`` date as the timestamp of its midnight (session time zone)."""
    return F.to_timestamp(F.lit(day), "yyyy-MM-dd")


def event_in_range(start: str, end: str, col: str = "timestamp") -> Column:
    """Event time within [start midnight, end midnight], both inclusive."""
    return F.col(col).between(midnight(start), midnight(end))


def envelopes_in_range(events: DataFrame, start: str, end: str) -> DataFrame:
    """The envelopes that can have an event time in the range, before any of them is flattened.

    Valid time texts all have one width, so they sort like the times. The filter
    compares texts, and Parquet skips the row groups whose statistics rule it out.
    """
    first, last = (F.date_format(midnight(day), EVENT_TIME_PATTERN) for day in (start, end))
    return events.where(F.col("timestamp").between(first, last))


def status_is(status: str = CONFIRMED, col: str = "product_booking_status") -> Column:
    """Booking status equal to ``status`` exactly (case matters)."""
    return F.col(col) == status


def carrier_starts_with(prefix: str = CARRIER_PREFIX, col: str = "product_operating_airline") -> Column:
    """Operating airline text starting with ``prefix`` (case matters)."""
    return F.col(col).startswith(prefix)


def origin_in(origins: tuple[str, ...] = DUTCH_ORIGINS, col: str = "product_origin_airport") -> Column:
    """Origin airport exactly one of ``origins``."""
    return F.col(col).isin(*origins)


def filter_event_range(rows: DataFrame, start: str, end: str) -> DataFrame:
    return rows.where(event_in_range(start, end))


def filter_status(rows: DataFrame, status: str = CONFIRMED) -> DataFrame:
    return rows.where(status_is(status))


def filter_carrier_prefix(rows: DataFrame, prefix: str = CARRIER_PREFIX) -> DataFrame:
    return rows.where(carrier_starts_with(prefix))


def filter_origin_list(rows: DataFrame, origins: tuple[str, ...] = DUTCH_ORIGINS) -> DataFrame:
    return rows.where(origin_in(origins))


def confirmed_departures(
    rows: DataFrame,
    start: str,
    end: str,
    status: str = CONFIRMED,
    carrier_prefix: str = CARRIER_PREFIX,
    origins: tuple[str, ...] = DUTCH_ORIGINS,
) -> DataFrame:
    """Flat rows in the event-time range with the given status, carrier prefix and origin.

    A NULL in any tested column drops the row.
    """
    return rows.where(
        event_in_range(start, end) & status_is(status) & carrier_starts_with(carrier_prefix) & origin_in(origins)
    )
