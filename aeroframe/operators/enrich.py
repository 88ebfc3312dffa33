"""Destination country, season and weekday for the selected flat rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe import schemas
from aeroframe.functions.ages import parse_number
from aeroframe.functions.calendar import departure_season, departure_weekday


def airport_countries(airports: DataFrame) -> DataFrame:
    """``iata``, ``country`` of every airport row with a code; shared codes stay repeated."""
    return airports.where(F.col("iata").isNotNull()).select("iata", "country")


def join_destination_country(rows: DataFrame, airports: DataFrame, dest_col: str = "product_destination_airport") -> DataFrame:
    """Left join each row to every airport whose ``iata`` equals its destination exactly.

    No match gives a NULL country; a code shared by several airports repeats
    the row, once per airport.
    """
    dim = airport_countries(airports)
    return rows.join(dim, rows[dest_col] == dim["iata"], "left").drop("iata")


def with_calendar(rows: DataFrame, departure_col: str = "product_departure_date") -> DataFrame:
    """Add ``season`` and ``day_of_week`` of the departure (UTC)."""
    return rows.withColumn("season", departure_season(departure_col)).withColumn(
        "day_of_week", departure_weekday(departure_col)
    )


def project_enriched(rows: DataFrame) -> DataFrame:
    """Keep the columns the destination report works on."""
    return rows.select(*schemas.ENRICHED_COLUMNS)


def enrich_departures(rows: DataFrame, airports: DataFrame) -> DataFrame:
    """Country join, then season and weekday, then the enriched projection."""
    return project_enriched(with_calendar(join_destination_country(rows, airports)))


def origin_offsets(airports: DataFrame) -> DataFrame:
    """Standard UTC offset in hours per airport code, from the row with the smallest ``airport_id``.

    A missing or non-numeric offset is NULL here and counts as 0 where used.
    """
    chosen = airports.where(F.col("iata").isNotNull()).groupBy("iata").agg(
        F.min_by("timezone", "airport_id").alias("timezone")
    )
    return chosen.select(F.col("iata").alias("_origin"), parse_number(F.col("timezone")).alias("utc_offset_hours"))


def with_local_calendar(rows: DataFrame, airports: DataFrame, departure_col: str = "product_departure_date") -> DataFrame:
    """Add ``season`` and ``day_of_week`` of the departure in the origin's standard local time.

    Daylight saving is ignored: local time is UTC plus the origin's fixed
    offset, or UTC when the origin has no usable offset.
    """
    offsets = origin_offsets(airports)
    joined = rows.join(offsets, rows["product_origin_airport"] == offsets["_origin"], "left").drop("_origin")
    shift = F.round(F.coalesce(F.col("utc_offset_hours"), F.lit(0.0)) * 3_600_000_000).cast("long")
    local = F.timestamp_micros(F.unix_micros(F.col(departure_col)) + shift)
    return (
        joined.withColumn("_local", local)
        .withColumn("season", departure_season("_local"))
        .withColumn("day_of_week", departure_weekday("_local"))
        .drop("_local", "utc_offset_hours")
    )
