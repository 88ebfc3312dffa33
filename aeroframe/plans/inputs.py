"""Access to the input tables of a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroframe.session import use_utc
from aeroframe.sources.tables import read_airports, read_booking_events, read_booking_feed, table_path


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_booking_events(use_utc(spark), table_path(folder, "booking_events"))


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_booking_feed(use_utc(spark), table_path(folder, "booking_feed"))


def airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_airports(use_utc(spark), table_path(folder, "airports"))
