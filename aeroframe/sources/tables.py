"""Landed tables: booking envelopes, landing lines and airports, as Parquet.

Each reader passes an explicit schema, so no scan is spent on inference and a
field missing from every file reads as NULL instead of failing the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aeroframe import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_booking_events(spark: SparkSession, path: str) -> DataFrame:
    """Nested booking envelopes, one row per delivered envelope."""
    return spark.read.schema(schemas.BOOKING_EVENT).parquet(path)


def read_booking_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw landing lines: one JSON text per row with its arrival metadata."""
    return spark.read.schema(schemas.BOOKING_FEED).parquet(path)


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """The airport list with its 14 text columns."""
    return spark.read.schema(schemas.AIRPORTS).parquet(path)
