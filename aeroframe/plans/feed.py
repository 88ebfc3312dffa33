"""Jobs on the raw landing feed: loading, quarantine, drift, redeliveries, landing and state upserts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from aeroframe.operators import feed as ops
from aeroframe.operators.upsert import add_partials, append_new_lines
from aeroframe.operators.flatten import flatten_bookings
from aeroframe.operators.quality import age_stats
from aeroframe.operators.report import aggregate_destinations, top_destinations
from aeroframe.operators.state import ENVELOPE_SCHEMA, envelope_partials, merged_record_state, state_from_partials
from aeroframe.plans import inputs
from aeroframe.plans.destination_report import DEFAULT_END, DEFAULT_START, enriched_rows, report_of
from aeroframe.sources.files import write_report_csv, write_table
from aeroframe.sources.lines import feed_envelopes
from aeroframe.sources.tables import read_booking_events, read_booking_feed
from aeroframe.sources.versions import VersionedTable
from aeroframe.session import checkpointed

log = logging.getLogger(__name__)


def count_events(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, corrupt lines, envelopes and flat rows of the landing feed."""
    return ops.count_events(inputs.feed(spark, folder))


def flatten_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The 22-column flat table of the feed's envelopes."""
    return flatten_bookings(feed_envelopes(inputs.feed(spark, folder)))


def load_feed(spark: SparkSession, folder: str, output_path: str) -> DataFrame:
    """Parse the feed, log its line counts, and write the flat rows as a Parquet table."""
    counts = Observation("feed lines")
    write_table(flatten_bookings(feed_envelopes(inputs.feed(spark, folder), counts=counts)), output_path)
    log.info("feed lines: %d, corrupt: %d", counts.get["records"], counts.get["corrupt"])
    return spark.read.parquet(output_path)


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines that are not JSON objects."""
    return ops.quarantine(inputs.feed(spark, folder))


def write_feed_quarantine(spark: SparkSession, folder: str, output_path: str) -> int:
    """Add the corrupt landing lines not yet quarantined to the quarantine folder; returns how many."""
    return append_new_lines(spark, feed_quarantine(spark, folder), output_path)


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields in landing lines that the booking layout does not know."""
    return ops.schema_drift(inputs.feed(spark, folder))


def feed_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines repeating an envelope already landed or sent earlier."""
    return ops.redeliveries(feed_envelopes(inputs.feed(spark, folder), keep=["line_id"]), inputs.events(spark, folder))


def feed_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day, how late lines land relative to their event time."""
    return ops.arrival_lateness(inputs.feed(spark, folder))


def ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes of the feed that the events table does not hold yet."""
    fresh = ops.new_envelopes(feed_envelopes(inputs.feed(spark, folder), keep=["line_id", "arrived_at"]), inputs.events(spark, folder))
    return fresh.select("record_locator", "envelop_number", "line_id", "arrived_at", "event_time")


def land_feed(spark: SparkSession, feed_path: str, events_path: str, quarantine_path: str) -> int:
    """Append new feed envelopes to the events table, in its nested layout, and quarantine bad lines.

    Safe to rerun: envelopes already in the events table are skipped, and
    lines already quarantined are not added again. Returns the number of
    envelopes appended.
    """
    lines = read_booking_feed(spark, feed_path)
    append_new_lines(spark, ops.rejected_lines(lines), quarantine_path)
    events = read_booking_events(spark, events_path)
    fresh = ops.new_envelopes(feed_envelopes(lines, keep=["line_id", "arrived_at"]), events)
    # Materialise before appending: the anti-join reads the table being appended to.
    staged = checkpointed(fresh.select("timestamp", "event"))
    staged.write.mode("append").parquet(events_path)
    return staged.count()


def merge_feed_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per-record current state over landed and feed envelopes."""
    return merged_record_state(inputs.events(spark, folder), feed_envelopes(inputs.feed(spark, folder)))


def upsert_feed_state(spark: SparkSession, folder: str, state_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Merge the envelopes of the tables into a state table keyed by record locator, and return it.

    ``state_path/envelopes`` keeps one small row per record and envelope and
    only grows, so an envelope that comes late still counts, in whatever order
    runs happen. ``state_path/records`` has the state of every record, worked out
    from it, as a ``VersionedTable``: readers find a complete state at any time.
    Feed lines that are not JSON objects are added to ``quarantine_path``
    when given, each line once however often the job runs.
    """
    lines = inputs.feed(spark, folder)
    if quarantine_path:
        append_new_lines(spark, ops.quarantine(lines), quarantine_path)
    landed = envelope_partials(inputs.events(spark, folder), from_feed=False)
    envelopes = f"{state_path}/envelopes"
    add_partials(landed.unionByName(envelope_partials(feed_envelopes(lines), from_feed=True)), envelopes)
    records = VersionedTable(spark, f"{state_path}/records")
    records.replace(state_from_partials(spark.read.schema(ENVELOPE_SCHEMA).parquet(envelopes)))
    return records.read()


def destination_report_from_feed(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The destination report computed from the raw landing lines."""
    return report_of(feed_envelopes(inputs.feed(spark, folder)), inputs.airports(spark, folder), start, end)


def run_report_from_feed(spark: SparkSession, folder: str, output_path: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The whole job on the feed: log counts, report, preview the top 20 and write CSV."""
    counts = Observation("feed lines")
    envelopes = feed_envelopes(inputs.feed(spark, folder), counts=counts)
    stats = age_stats(envelopes).persist()
    report = aggregate_destinations(enriched_rows(feed_envelopes(inputs.feed(spark, folder)), inputs.airports(spark, folder), start, end, stats=stats)).persist()
    try:
        stats.first()
        log.info("feed lines: %d, corrupt: %d", counts.get["records"], counts.get["corrupt"])
        top_destinations(report).show(20, truncate=False)
        write_report_csv(report, output_path)
    finally:
        report.unpersist()
        stats.unpersist()
    return report

