"""Streams that keep per-record state: the current record state and activity sessions.

A batch parses its own lines only and stores one small row per record and
envelope, or per line time; such rows are folded together from time to time. After
every batch the table of record states is published as a new complete version,
merged from these rows. Results never depend on where batches were cut.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe.functions.times import parse_event_time
from aeroframe.operators.state import ENVELOPE_SCHEMA, envelope_partials, merged_partials, state_from_partials
from aeroframe.sources.lines import feed_envelopes
from aeroframe.sources.versions import BatchStore, VersionedTable
from aeroframe.streaming.common import feed_stream, read_batches, run_to_end, start_batches, write_batch


class RecordStates:
    """Stored envelope partials under ``root`` and the state table published from them.

    The landed envelopes are batch 0, those of the stream follow.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.partials = BatchStore(spark, os.path.join(root, "partials"), ENVELOPE_SCHEMA, merged_partials)
        self.published = VersionedTable(spark, os.path.join(root, "records"))

    def add(self, partials: DataFrame, batch: int) -> None:
        self.partials.add(partials, batch)
        self.published.replace(state_from_partials(self.partials.read()))


def published_state(spark: SparkSession, root: str) -> DataFrame:
    """The state of every record as of the last completed batch, for any reader."""
    return RecordStates(spark, root).published.read()


def start_state(spark: SparkSession, events: DataFrame, feed_path: str, root: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start from the landed ``events``, then upsert every line that lands."""
    states = RecordStates(spark, root)
    if not states.partials.has(0):
        states.add(envelope_partials(events, from_feed=False), 0)
    stream = feed_stream(spark, feed_path, max_files_per_trigger)
    return start_batches(stream, lambda df, batch_id: states.add(envelope_partials(feed_envelopes(df), from_feed=True), batch_id + 1), checkpoint, available_now)


def run_state(spark: SparkSession, events: DataFrame, feed_path: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start_state(spark, events, feed_path, root, checkpoint, True, max_files_per_trigger))
    return published_state(spark, root)


# Envelopes of a record closer than this in event time belong to one session.
SESSION_GAP_MICROS = 30 * 60 * 1_000_000

LINE_TIME_SCHEMA = T.StructType([T.StructField("locator", T.StringType()), T.StructField("event_time", T.TimestampType())])


def line_times(lines: DataFrame) -> DataFrame:
    """Record locator and event time of each JSON-object line that has both."""
    envelopes = feed_envelopes(lines)
    return envelopes.select(
        F.col("event.DataElement.travelrecord.recordLocator").alias("locator"),
        parse_event_time(F.col("timestamp")).alias("event_time"),
    ).where(F.col("locator").isNotNull() & F.col("event_time").isNotNull())


def sessions(times: DataFrame) -> DataFrame:
    """Activity sessions per record: a gap above 30 minutes starts a new one.

    The window orders one record's line times; a record's envelopes are few.
    """
    order = Window.partitionBy("locator").orderBy("event_time")
    gap = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(order))
    starts = F.coalesce((gap > SESSION_GAP_MICROS).cast("int"), F.lit(1))
    numbered = times.withColumn("_new", starts).withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = numbered.groupBy("locator", "_session").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("_last"), F.count(F.lit(1)).alias("envelopes")
    )
    return grouped.select(
        F.col("locator").alias("record_locator"),
        "session_start",
        (F.col("_last") + F.expr("INTERVAL 30 MINUTES")).alias("session_end"),
        "envelopes",
    )


def session_batch(lines: DataFrame, batch_id: int, root: str) -> None:
    """Store the batch's line times."""
    write_batch(line_times(lines), os.path.join(root, "times"), batch_id)


def _stored_times(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, os.path.join(root, "times"), LINE_TIME_SCHEMA)


def all_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every session over all lines processed so far, closed or still open."""
    return sessions(_stored_times(spark, root))


def start_sessions(spark: SparkSession, feed_path: str, root: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    stream = feed_stream(spark, feed_path, max_files_per_trigger)
    return start_batches(stream, lambda df, batch_id: session_batch(df, batch_id, root), checkpoint, available_now)


def run_sessions(spark: SparkSession, feed_path: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start_sessions(spark, feed_path, root, checkpoint, True, max_files_per_trigger))
    return all_sessions(spark, root)


# Lines land up to 45 days after their event time; a session is closed once no line can still land in it.
LATENESS = "46 days"
# Lines exactly 30 minutes apart share a session; event times have milliseconds, so a microsecond more includes them.
SESSION_GAP = "30 minutes 1 microsecond"
CLOSED_SCHEMA = "record_locator string, session_start timestamp, session_end timestamp, envelopes bigint"


def start_closed_sessions(spark: SparkSession, feed_path: str, out_path: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None, lateness: str = LATENESS):
    """Write each session to ``out_path`` once, when it closes.

    Spark keeps the open sessions in its state store and emits one as soon as
    the latest event time seen, less ``lateness``, passes its end. Checkpoint and output
    together make sure that a restart repeats none.
    """
    timed = line_times(feed_stream(spark, feed_path, max_files_per_trigger)).withWatermark("event_time", lateness)
    window = F.session_window("event_time", SESSION_GAP).alias("session")
    closed = timed.groupBy(F.col("locator").alias("record_locator"), window).agg(F.count(F.lit(1)).alias("envelopes"))
    end = F.col("session.end") - F.expr("INTERVAL 1 MICROSECOND")
    rows = closed.select("record_locator", F.col("session.start").alias("session_start"), end.alias("session_end"), "envelopes")
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_path)


def run_closed_sessions(spark: SparkSession, feed_path: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed line and return the sessions closed so far."""
    run_to_end(start_closed_sessions(spark, feed_path, out_path, checkpoint, True, max_files_per_trigger))
    return spark.read.schema(CLOSED_SCHEMA).parquet(out_path)
