"""Single operators of the booking job, each run on its own over the tables.

These expose the building blocks of the destination report one at a time:
the two explodes, the four selection filters, the two age filters, the
country join, the two aggregates, the time parsers, the calendar labels and
the age fill. Each returns the rows that operator produces from the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe import schemas
from aeroframe.functions.ages import MAX_AGE, MIN_AGE
from aeroframe.functions.calendar import departure_season as season_of, departure_weekday as weekday_of
from aeroframe.functions.times import parse_event_time as parse_event, parse_record_time
from aeroframe.operators import filters
from aeroframe.operators.enrich import join_destination_country as join_country
from aeroframe.operators.flatten import flatten_bookings
from aeroframe.operators.quality import age_stats, replace_bad_age as fill_age
from aeroframe.operators.report import REPORT_KEYS
from aeroframe.operators.report import average_age as mean_age_column
from aeroframe.operators.report import distinct_passengers as distinct_column
from aeroframe.plans import inputs
from aeroframe.plans.bookings import SELECTION_END, SELECTION_START
from aeroframe.plans.destination_report import enrich_departures_table

TR = schemas.TRAVEL_RECORD_PATH


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_bookings(inputs.events(spark, folder))


def explode_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per passenger entry, with its envelope's locator, number and time text."""
    rows = inputs.events(spark, folder).select(
        F.col(f"{TR}.recordLocator").alias("record_locator"),
        F.col(f"{TR}.envelopNumber").alias("envelop_number"),
        "timestamp",
        F.explode(F.col(f"{TR}.passengersList")).alias("p"),
    )
    return rows.select("record_locator", "envelop_number", "timestamp", "p.*")


def explode_products(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product entry, flight fields flattened, with its envelope's locator, number and time text."""
    rows = inputs.events(spark, folder).select(
        F.col(f"{TR}.recordLocator").alias("record_locator"),
        F.col(f"{TR}.envelopNumber").alias("envelop_number"),
        "timestamp",
        F.explode(F.col(f"{TR}.productsList")).alias("p"),
    )
    product_fields = [f.name for f in schemas.PRODUCT.fields if f.name != "flight"]
    flight_fields = [f.name for f in schemas.FLIGHT.fields]
    return rows.select(
        "record_locator",
        "envelop_number",
        "timestamp",
        *[F.col(f"p.{c}").alias(c) for c in product_fields],
        *[F.col(f"p.flight.{c}").alias(c) for c in flight_fields],
    )


def filter_event_range(spark: SparkSession, folder: str, start: str = SELECTION_START, end: str = SELECTION_END) -> DataFrame:
    """Flat rows with event time between the two midnights, inclusive."""
    events = filters.envelopes_in_range(inputs.events(spark, folder), start, end)
    return filters.filter_event_range(flatten_bookings(events), start, end)


def filter_status(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rows with booking status exactly CONFIRMED."""
    return filters.filter_status(_flat(spark, folder))


def filter_carrier_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rows whose operating airline starts with KL."""
    return filters.filter_carrier_prefix(_flat(spark, folder))


def filter_origin_list(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rows departing from AMS, RTM or EIN."""
    return filters.filter_origin_list(_flat(spark, folder))


def filter_age_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rows whose age is below 0 or above 120."""
    age = F.col("passenger_age")
    return _flat(spark, folder).where((age < MIN_AGE) | (age > MAX_AGE))


def filter_age_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rows whose age is 0 or more: the rows the repair mean is taken over."""
    return _flat(spark, folder).where(F.col("passenger_age") >= MIN_AGE)


def join_destination_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every flat row with the country of each airport holding its destination code."""
    return join_country(_flat(spark, folder), inputs.airports(spark, folder))


def distinct_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct passengers per destination, country, season and weekday of the report's rows."""
    return enrich_departures_table(spark, folder).groupBy(*REPORT_KEYS).agg(distinct_column())


def average_age(spark: SparkSession, folder: str) -> DataFrame:
    """Mean repaired age per destination, country, season and weekday of the report's rows."""
    return enrich_departures_table(spark, folder).groupBy(*REPORT_KEYS).agg(mean_age_column())


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each envelope's time text and its strict parse."""
    return inputs.events(spark, folder).select(
        F.col("timestamp").alias("timestamp_text"), parse_event(F.col("timestamp")).alias("timestamp")
    )


def parse_record_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per product entry: creation, departure and arrival texts and their strict parses."""
    rows = inputs.events(spark, folder).select(F.col(f"{TR}.creationDate").alias("c"), F.explode(F.col(f"{TR}.productsList.flight")).alias("f"))
    return rows.select(
        F.col("c").alias("creation_text"),
        parse_record_time(F.col("c")).alias("creation"),
        F.col("f.departureDate").alias("departure_text"),
        parse_record_time(F.col("f.departureDate")).alias("departure"),
        F.col("f.arrivalDate").alias("arrival_text"),
        parse_record_time(F.col("f.arrivalDate")).alias("arrival"),
    )


def departure_season(spark: SparkSession, folder: str) -> DataFrame:
    """Per product entry: departure text and its season."""
    rows = inputs.events(spark, folder).select(F.explode(F.col(f"{TR}.productsList.flight.departureDate")).alias("departure_text"))
    return rows.select("departure_text", season_of(parse_record_time(F.col("departure_text"))).alias("season"))


def departure_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Per product entry: departure text and its English weekday name."""
    rows = inputs.events(spark, folder).select(F.explode(F.col(f"{TR}.productsList.flight.departureDate")).alias("departure_text"))
    return rows.select("departure_text", weekday_of(parse_record_time(F.col("departure_text"))).alias("day_of_week"))


def replace_bad_age(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rows with every negative or missing age set to the mean of the non-negative ones."""
    events = inputs.events(spark, folder)
    fill = age_stats(events).select("mean_age").scalar()
    return flatten_bookings(events).withColumn("passenger_age", fill_age(F.col("passenger_age"), fill))
