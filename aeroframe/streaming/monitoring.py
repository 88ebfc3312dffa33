"""Feed monitoring streams: envelopes per event hour with late lines set aside, and per-file quality."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe.functions.times import parse_event_time
from aeroframe.sources.lines import is_json_object, parse_lines
from aeroframe.streaming.common import feed_stream, read_batches, run_to_end, start_batches, write_batch

# Lines landing more than this long after their event time are late.
LATE_AFTER = "2 hours"
LATE_AFTER_MICROS = 2 * 3600 * 1_000_000

HOUR_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("envelopes", T.LongType()),
        T.StructField("late_lines", T.LongType()),
    ]
)


def timed_lines(lines: DataFrame) -> DataFrame:
    """JSON-object lines with a parsed event time and a ``late`` flag."""
    parsed = parse_lines(lines, keep=lines.columns).where(~F.col("is_corrupt"))
    timed = parsed.withColumn("event_time", parse_event_time(F.col("timestamp"))).where(F.col("event_time").isNotNull())
    late = F.unix_micros("arrived_at") - F.unix_micros("event_time") > LATE_AFTER_MICROS
    return timed.withColumn("late", late)


def hourly_batch(lines: DataFrame, batch_id: int, root: str) -> None:
    """Store this batch's per-hour counts and its late lines, then publish the current hourly table."""
    timed = timed_lines(lines).persist()
    try:
        hours = timed.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
            F.count_if(~F.col("late")).alias("envelopes"), F.count_if("late").alias("late_lines")
        )
        write_batch(hours.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "envelopes", "late_lines"), os.path.join(root, "hours"), batch_id)
        write_batch(timed.where("late").select(*lines.columns, "event_time"), os.path.join(root, "late"), batch_id)
    finally:
        timed.unpersist()
    # Publish the current table: one row per event hour seen so far.
    hourly_counts(lines.sparkSession, root).write.mode("overwrite").parquet(os.path.join(root, "hourly"))


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes and late lines per event hour over all processed batches."""
    parts = read_batches(spark, os.path.join(root, "hours"), HOUR_SCHEMA)
    return parts.groupBy("window_start", "window_end").agg(
        F.sum("envelopes").cast("long").alias("envelopes"), F.sum("late_lines").cast("long").alias("late_lines")
    )


def start_hourly(spark: SparkSession, feed_path: str, root: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    stream = feed_stream(spark, feed_path, max_files_per_trigger)
    return start_batches(stream, lambda df, batch_id: hourly_batch(df, batch_id, root), checkpoint, available_now)


def run_hourly(spark: SparkSession, feed_path: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start_hourly(spark, feed_path, root, checkpoint, True, max_files_per_trigger))
    return hourly_counts(spark, root)


def file_quality(lines: DataFrame) -> DataFrame:
    """Per landing file: lines, corrupt lines, arrival span and the largest line number.

    Runs as a stateful streaming aggregation: Spark keeps one state row per
    file in its state store and restores it from the checkpoint.
    """
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~is_json_object("line")).alias("corrupt_lines"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.max("line_no").alias("max_line_no"),
    )


def start_quality(spark: SparkSession, feed_path: str, out_path: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Maintain per-file quality; each trigger rewrites ``out_path`` with the full current table."""
    stream = file_quality(feed_stream(spark, feed_path, max_files_per_trigger))

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_path)

    writer = stream.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_quality(spark: SparkSession, feed_path: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start_quality(spark, feed_path, out_path, checkpoint, True, max_files_per_trigger))
    return spark.read.parquet(out_path)
