"""The destination report: who flies confirmed KL departures out of the Netherlands.

For envelopes whose event time lies in a date range, count the distinct
passengers holding a confirmed flight operated by a KL carrier from AMS, RTM
or EIN, with their mean age, per destination airport, country, departure
season and departure weekday.

Steps: read the envelopes and airports, flatten to one row per envelope,
passenger and flight, check the ages over all flat rows and repair them when
the check fails, select the confirmed departures, add country, season and
weekday, then aggregate. ``run`` adds the side effects of the batch job: the
raw record count in the log, a preview of the 20 leading rows and the CSV
report. It is also a command line::

    python -m aeroframe.plans.destination_report --input_path DIR \
        --start_date 2019-03-01 --end_date 2019-03-31 --output_path OUT

``DIR`` holds the tables as Parquet, or with ``--input_format text`` the feed's
text files ``bookings/booking.json`` and ``airports/airports.dat``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, Observation, SparkSession

from aeroframe.operators.enrich import enrich_departures
from aeroframe.operators.filters import CARRIER_PREFIX, CONFIRMED, DUTCH_ORIGINS, confirmed_departures, envelopes_in_range
from aeroframe.operators.flatten import flatten_bookings
from aeroframe.operators.quality import age_stats, repair_ages
from aeroframe.operators.report import aggregate_destinations, top_destinations
from aeroframe.plans import inputs
from aeroframe.session import use_utc
from aeroframe.sources.files import EXACT_CSV, read_airports_csv, read_bookings_json, write_report_csv

log = logging.getLogger(__name__)

# Flat columns the report reads: selection, country join, calendar and measures.
REPORT_COLUMNS = [
    "timestamp",
    "passenger_age",
    "passenger_category",
    "passenger_type",
    "passenger_uci",
    "product_booking_status",
    "product_departure_date",
    "product_origin_airport",
    "product_destination_airport",
    "product_operating_airline",
]

# Event-date range of the report when none is given.
DEFAULT_START = "2018-01-01"
DEFAULT_END = "2019-12-31"


def enriched_rows(
    events: DataFrame,
    airports: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    status: str = CONFIRMED,
    carrier_prefix: str = CARRIER_PREFIX,
    origins: tuple[str, ...] = DUTCH_ORIGINS,
    stats: DataFrame | None = None,
) -> DataFrame:
    """The rows the report aggregates: repaired, selected and enriched flat rows.

    The age statistics cover every flat row of ``events``, before any filter.
    """
    stats = age_stats(events) if stats is None else stats
    flat = repair_ages(flatten_bookings(envelopes_in_range(events, start, end), columns=REPORT_COLUMNS), stats)
    kept = confirmed_departures(flat, start, end, status, carrier_prefix, origins)
    return enrich_departures(kept, airports)


def report_of(events: DataFrame, airports: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, **kw) -> DataFrame:
    """The sorted destination report of ``events``."""
    return aggregate_destinations(enriched_rows(events, airports, start, end, **kw))


def destination_report(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Distinct passengers and mean age per destination, country, season and weekday."""
    return report_of(inputs.events(spark, folder), inputs.airports(spark, folder), start, end)


def text_inputs(spark: SparkSession, input_path: str) -> tuple[DataFrame, DataFrame]:
    """Bookings (one JSON object per line) and airports (CSV without a header) from text files under one path.

    Either may be a file or a folder of part files. A malformed bookings line
    counts as a record and gives no rows.
    """
    bookings = read_bookings_json(spark, f"{input_path}/bookings/booking.json")
    return bookings, read_airports_csv(spark, f"{input_path}/airports/airports.dat", **EXACT_CSV)


def enrich_departures_table(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The enriched rows of the report, as a table to reuse."""
    return enriched_rows(inputs.events(spark, folder), inputs.airports(spark, folder), start, end)


def top_destinations_report(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The 20 leading report rows by distinct passengers, ranked."""
    return top_destinations(destination_report(spark, folder), n)


def run(
    spark: SparkSession,
    events: DataFrame,
    airports: DataFrame,
    output_path: str,
    start: str,
    end: str,
    preview_rows: int = 20,
) -> DataFrame:
    """Run the batch job: log counts, validate and repair, report, preview and write CSV.

    The report is small (one row per destination, country, season and
    weekday), so it is persisted once and reused by the preview and the write.
    """
    records = Observation("booking records")
    stats = age_stats(events, records).persist()
    row = stats.first()
    log.info("read %d booking records", records.get["count"])
    if row["out_of_range"]:
        log.warning(
            "age check failed: %d flat rows outside 0..120; negative and missing ages get the mean %s",
            row["out_of_range"],
            row["mean_age"],
        )
    report = aggregate_destinations(enriched_rows(events, airports, start, end, stats=stats)).persist()
    try:
        print(f"The {preview_rows} destinations with most passengers:")
        report.show(preview_rows, truncate=False)
        write_report_csv(report, f"{output_path.rstrip('/')}/report")
    finally:
        # Release the caches, so a later run over changed files computes afresh.
        report.unpersist()
        stats.unpersist()
    return report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Destination report of confirmed KL departures from the Netherlands")
    parser.add_argument("--input_path", required=True, help="folder with the bookings and the airports")
    parser.add_argument(
        "--input_format",
        choices=["parquet", "text"],
        default="parquet",
        help="parquet: booking_events.parquet and airports.parquet; text: bookings/booking.json and airports/airports.dat",
    )
    parser.add_argument("--start_date", required=True, help="first event date, yyyy-MM-dd")
    parser.add_argument("--end_date", required=True, help="last event date (its midnight), yyyy-MM-dd")
    parser.add_argument("--output_path", required=True, help="folder for the CSV report")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName("destination_report").getOrCreate()
    if args.input_format == "text":
        events, airports = text_inputs(use_utc(spark), args.input_path)
    else:
        events, airports = inputs.events(spark, args.input_path), inputs.airports(spark, args.input_path)
    run(spark, events, airports, args.output_path, args.start_date, args.end_date)
    return 0


if __name__ == "__main__":
    sys.exit(main())
