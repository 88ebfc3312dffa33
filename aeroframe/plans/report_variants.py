"""Variants of the destination report over the same selected rows.

All start from the enriched rows of the destination report (default event
range, age repair over all flat rows, confirmed KL departures from AMS, RTM
or EIN, country by exact code) and regroup or re-label them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroframe.operators import report
from aeroframe.operators.enrich import join_destination_country, project_enriched, with_local_calendar
from aeroframe.operators.filters import confirmed_departures, envelopes_in_range
from aeroframe.operators.flatten import flatten_bookings
from aeroframe.operators.quality import age_stats, repair_ages
from aeroframe.plans import inputs
from aeroframe.plans.destination_report import DEFAULT_END, DEFAULT_START, REPORT_COLUMNS, enriched_rows


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_rows(inputs.events(spark, folder), inputs.airports(spark, folder), DEFAULT_START, DEFAULT_END)


def report_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct passengers and mean age per country and season."""
    return report.report_by_country(_rows(spark, folder))


def report_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Destination report with country and overall subtotals."""
    return report.report_rollup(_rows(spark, folder))


def weekday_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct passengers per destination with one column per departure weekday."""
    return report.weekday_pivot(_rows(spark, folder))


def monthly_destination_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly distinct passengers per destination and the change from the previous month."""
    return report.monthly_destination_trend(_rows(spark, folder))


def age_band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct passengers per destination and age band."""
    return report.age_band_distribution(_rows(spark, folder))


def daily_destination_report(spark: SparkSession, folder: str) -> DataFrame:
    """The destination report per event day."""
    return report.daily_destination_report(_rows(spark, folder))


def write_daily_destination_report(spark: SparkSession, folder: str, output_path: str) -> None:
    """Write the daily report partitioned by ``event_day``, replacing only the days present in this run."""
    (
        daily_destination_report(spark, folder)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_day")
        .parquet(output_path)
    )


def approx_distinct_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct passengers per destination."""
    return report.approx_distinct_passengers(_rows(spark, folder))


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile age per destination."""
    return report.approx_age_quantiles(_rows(spark, folder))


def local_departure_weekday(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The destination report with season and weekday in the origin's standard local time."""
    events = inputs.events(spark, folder)
    airports = inputs.airports(spark, folder)
    flat = repair_ages(flatten_bookings(envelopes_in_range(events, start, end), columns=REPORT_COLUMNS), age_stats(events))
    kept = confirmed_departures(flat, start, end)
    rows = project_enriched(with_local_calendar(join_destination_country(kept, airports), airports))
    return report.aggregate_destinations(rows)
