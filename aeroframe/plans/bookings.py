"""Jobs on the flat booking table: flattening, the age check and repair, selection.

The flat table has one row per envelope, passenger entry and product entry,
22 columns wide, with times and ages typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroframe.operators.enrich import with_calendar, join_destination_country
from aeroframe.operators.filters import confirmed_departures as select_confirmed, envelopes_in_range
from aeroframe.operators.flatten import flatten_bookings as flatten
from aeroframe.operators.quality import age_stats, mean_age as mean_of, repair_ages as repair, validate_ages as validate
from aeroframe.operators.report import aggregate_destinations as aggregate
from aeroframe.plans import inputs
from aeroframe.sources.files import write_table

# Event-date range of the confirmed-departure selection when none is given.
SELECTION_START = "2019-01-01"
SELECTION_END = "2019-06-30"


def flatten_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The 22-column flat booking table of all envelopes."""
    return flatten(inputs.events(spark, folder))


def write_flat_bookings(spark: SparkSession, folder: str, output_path: str) -> None:
    """Flatten the envelopes of ``folder`` into a Parquet table at ``output_path``."""
    write_table(flatten_bookings(spark, folder), output_path)


def validate_ages(spark: SparkSession, folder: str) -> DataFrame:
    """One row: whether every flat age is within 0..120, how many are not, and the flat row count."""
    return validate(age_stats(inputs.events(spark, folder)))


def mean_age(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the mean of the non-negative flat ages and how many there are."""
    return mean_of(age_stats(inputs.events(spark, folder)))


def repair_ages(spark: SparkSession, folder: str) -> DataFrame:
    """The flat table with negative and missing ages set to the mean, when the age check fails."""
    events = inputs.events(spark, folder)
    return repair(flatten(events), age_stats(events))


def confirmed_departures(spark: SparkSession, folder: str, start: str = SELECTION_START, end: str = SELECTION_END) -> DataFrame:
    """Flat rows of confirmed KL-operated departures from AMS, RTM or EIN with event time in range."""
    return select_confirmed(flatten(envelopes_in_range(inputs.events(spark, folder), start, end)), start, end)


def aggregate_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct passengers and mean age per destination, country, season and weekday over all flat rows."""
    rows = with_calendar(join_destination_country(flatten(inputs.events(spark, folder)), inputs.airports(spark, folder)))
    return aggregate(rows)
