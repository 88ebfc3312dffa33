"""Continuous ingestion: landing lines to the flat booking table, malformed lines to quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe import schemas
from aeroframe.operators.flatten import flatten_bookings
from aeroframe.sources.lines import parse_lines
from aeroframe.streaming.common import feed_stream, read_batches, run_to_end, start_batches, write_batch


def flatten_batch(lines: DataFrame, flat_path: str, quarantine_path: str, batch_id: int) -> None:
    """Flatten one batch of lines; lines that are not JSON objects go to quarantine."""
    parsed = parse_lines(lines, keep=lines.columns).persist()
    try:
        write_batch(parsed.where(F.col("is_corrupt")).select(*lines.columns), quarantine_path, batch_id)
        write_batch(flatten_bookings(parsed.where(~F.col("is_corrupt"))), flat_path, batch_id)
    finally:
        parsed.unpersist()


def start(spark: SparkSession, feed_path: str, out_root: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the flattening stream; flat rows go to ``out_root/flat``, bad lines to ``out_root/quarantine``."""
    flat_path = os.path.join(out_root, "flat")
    quarantine_path = os.path.join(out_root, "quarantine")
    stream = feed_stream(spark, feed_path, max_files_per_trigger)
    return start_batches(
        stream, lambda df, batch_id: flatten_batch(df, flat_path, quarantine_path, batch_id), checkpoint, available_now
    )


def flat_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The flat rows landed by the stream so far."""
    return read_batches(spark, os.path.join(out_root, "flat"), _flat_schema(spark))


def _flat_schema(spark: SparkSession):
    empty = spark.createDataFrame([], schemas.BOOKING_EVENT)
    return flatten_bookings(empty).schema


def run(spark: SparkSession, feed_path: str, out_root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed line and return the flat table."""
    run_to_end(start(spark, feed_path, out_root, checkpoint, True, max_files_per_trigger))
    return flat_table(spark, out_root)
