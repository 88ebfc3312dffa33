"""Landing, upserts and partitioned writes are safe to rerun."""

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aeroframe.operators import feed as ops
from aeroframe.plans import feed, report_variants
from aeroframe.sources.tables import read_booking_events


def _copy_events(small_folder, target):
    os.makedirs(target)
    shutil.copy(os.path.join(small_folder, "booking_events.parquet"), os.path.join(target, "part-0.parquet"))
    return target


def test_landing_the_feed_twice_appends_once(spark, small_folder, scratch_dir):
    events_path = _copy_events(small_folder, os.path.join(scratch_dir, "events"))
    quarantine = os.path.join(scratch_dir, "quarantine")
    feed_path = os.path.join(small_folder, "booking_feed.parquet")
    before = read_booking_events(spark, events_path).count()
    first = feed.land_feed(spark, feed_path, events_path, quarantine)
    assert first == feed.ingest_feed(spark, small_folder).count()
    assert read_booking_events(spark, events_path).count() == before + first
    second = feed.land_feed(spark, feed_path, events_path, quarantine)
    assert second == 0
    assert read_booking_events(spark, events_path).count() == before + first
    rejected = ops.rejected_lines(spark.read.parquet(feed_path)).count()
    assert spark.read.parquet(quarantine).count() == rejected


def test_daily_report_rewrites_only_its_days(spark, small_folder, scratch_dir):
    out = os.path.join(scratch_dir, "daily")
    report_variants.write_daily_destination_report(spark, small_folder, out)
    days = {d for d in os.listdir(out) if d.startswith("event_day=")}
    assert days
    kept = sorted(days)[0]
    marker = os.path.join(out, kept)
    report_variants.write_daily_destination_report(spark, small_folder, out)
    assert {d for d in os.listdir(out) if d.startswith("event_day=")} == days
    assert os.path.isdir(marker)
    total = spark.read.parquet(out).count()
    assert total == report_variants.daily_destination_report(spark, small_folder).count()


def test_feed_counts_add_up(spark, small_folder):
    row = feed.count_events(spark, small_folder).first()
    assert row.records == pq.read_metadata(os.path.join(small_folder, "booking_feed.parquet")).num_rows
    assert row.envelopes + row.corrupt_records == row.records
    assert row.flat_rows == feed.flatten_feed(spark, small_folder).count()


def test_schema_drift_finds_the_extra_field(spark, small_folder):
    paths = {r.path: r.lines for r in feed.feed_schema_drift(spark, small_folder).collect()}
    with_channel = spark.read.parquet(os.path.join(small_folder, "booking_feed.parquet")).where(F.col("line").contains('"channel"')).count()
    if with_channel:
        assert any(p.endswith("channel") for p in paths)


def test_schema_drift_finds_keys_in_place_of_texts_and_lists(spark):
    """Made-up lines with objects where the layout has texts or lists."""
    records = [
        '{"passengersList": [{"age": {"value": {"deep": 1}}}, {"age": {"value": 2}}], "productsList": {"foo": 1}}',
        '{"creationDate": [[{"day": 1}]], "productsList": [{"flight": [{"gate": 1}]}, {"flight": {"originAirport": {"code": "AMS"}}}]}',
    ]
    lines = spark.createDataFrame([(f'{{"event": {{"DataElement": {{"travelrecord": {r}}}}}}}',) for r in records] + [('{"event": ',)], "line string")
    at = "event.DataElement.travelrecord."
    keys = ["passengersList[].age.value", "productsList.foo", "creationDate[][].day", "productsList[].flight[].gate", "productsList[].flight.originAirport.code"]
    found = ops.schema_drift(lines)
    assert {(r.path, r.lines) for r in found.collect()} == {(at + k, 1) for k in keys}
    assert "Python" not in found._jdf.queryExecution().toString()


def test_schema_drift_of_odd_lines(spark):
    """Made-up lines: malformed ones, repeated keys, keys that look like paths, text that looks like an object."""
    texts = ['{"a":1}]', '{"b":1} x', "null", '{"timestamp":"{\\"c\\":1}"}', '{"timestamp":{"d":1},"timestamp":{"e":1}}', '{"event.DataElement":1,"f":[{"g":1}]}', '{"timestamp":[[[[[[[[[[{"h":1}]]]]]]]]]]}']
    found = ops.schema_drift(spark.createDataFrame([(t,) for t in texts], "line string"))
    assert {(r.path, r.lines) for r in found.collect()} == {(p, 1) for p in ["timestamp.e", "event.DataElement", "f", "timestamp" + "[]" * 10 + ".h"]}
