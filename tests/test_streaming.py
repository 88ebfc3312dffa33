"""Streams give the batch result whatever the batch boundaries, and survive a stop and restart."""

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from aeroframe.plans import feed as feed_jobs
from aeroframe.plans.destination_report import DEFAULT_END, DEFAULT_START, report_of
from aeroframe.plans import inputs
from aeroframe.sources.lines import feed_envelopes
from aeroframe.sql import reference_sql
from aeroframe.streaming import flatten, monitoring, report, state
from oracle import as_bag, assert_same, duck

PARTS = 3


def _split_feed(folder, target):
    """Write the feed as PARTS files in line_id order; returns their paths."""
    table = pq.read_table(os.path.join(folder, "booking_feed.parquet")).sort_by("line_id")
    step = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(target, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def staged(scratch_dir, small_folder):
    """Feed parts staged outside the watched folder, moved in one by one by the test."""
    staging = os.path.join(scratch_dir, "staging")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    return _split_feed(small_folder, staging), landing, scratch_dir


def _land(part, landing):
    os.link(part, os.path.join(landing, os.path.basename(part)))


def staged_all(parts, landing):
    for part in parts:
        _land(part, landing)
    return landing


def _run_in_two_stops(parts, landing, runner):
    """Land the first parts, run to the end, land the rest, run again from the same checkpoint."""
    for part in parts[:-1]:
        _land(part, landing)
    runner()
    _land(parts[-1], landing)
    return runner()


def test_flatten_stream_equals_batch_flattening(spark, staged, small_folder):
    parts, landing, root = staged
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    got = _run_in_two_stops(parts, landing, lambda: flatten.run(spark, landing, out, ckpt, max_files_per_trigger=1))
    again = flatten.run(spark, landing, out, ckpt)
    expected = feed_jobs.flatten_feed(spark, small_folder).collect()
    assert as_bag(got.collect()) == as_bag(expected)
    assert again.count() == len(expected)
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert quarantined == feed_jobs.feed_quarantine(spark, small_folder).count()


def test_report_and_state_are_published_after_every_batch(spark, staged, small_folder):
    """Also by streams that nobody waits for; the stored partials are folded on the way."""
    parts, landing, root = staged
    airports, events = inputs.airports(spark, small_folder), inputs.events(spark, small_folder)
    seen = []
    for part in parts:
        _land(part, landing)
        report.start(spark, landing, airports, os.path.join(root, "r"), os.path.join(root, "rc"), DEFAULT_START, DEFAULT_END).awaitTermination()
        state.start_state(spark, events, landing, os.path.join(root, "s"), os.path.join(root, "sc")).awaitTermination()
        lines = inputs.feed(spark, small_folder).join(spark.read.parquet(landing).select("line_id"), "line_id", "left_semi")
        assert as_bag(report.published_report(spark, os.path.join(root, "r")).collect()) == as_bag(report_of(feed_envelopes(lines), airports).collect())
        seen.append(state.published_state(spark, os.path.join(root, "s")).agg({"envelopes": "sum"}).first()[0])
    assert seen == sorted(set(seen))


def test_hourly_stream(spark, staged, small_folder):
    parts, landing, root = staged
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    got = _run_in_two_stops(parts, landing, lambda: monitoring.run_hourly(spark, landing, out, ckpt, max_files_per_trigger=1))
    assert_same(got.collect(), duck(small_folder, reference_sql("aeroframe.plans", "hourly_envelopes_stream")))


def test_file_quality_stream(spark, staged, small_folder):
    parts, landing, root = staged
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    got = _run_in_two_stops(parts, landing, lambda: monitoring.run_quality(spark, landing, out, ckpt, max_files_per_trigger=1))
    assert_same(got.collect(), duck(small_folder, reference_sql("aeroframe.plans", "feed_quality_stream")))


def test_session_stream(spark, staged, small_folder):
    parts, landing, root = staged
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    got = _run_in_two_stops(parts, landing, lambda: state.run_sessions(spark, landing, out, ckpt, max_files_per_trigger=1))
    assert_same(got.collect(), duck(small_folder, reference_sql("aeroframe.plans", "record_activity_sessions")))


def test_every_due_session_is_closed(spark, staged):
    """Also those of records that the last batches did not touch."""
    parts, landing, root = staged
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    everything = state.run_sessions(spark, staged_all(parts, landing), out, ckpt).collect()
    latest_event = max(r.session_end for r in everything) - timedelta(minutes=30)
    due = {r for r in everything if r.session_end + timedelta(days=46) <= latest_event}
    assert due
    closed = state.run_closed_sessions(spark, landing, f"{out}-closed", f"{ckpt}-closed", max_files_per_trigger=1).collect()
    assert set(closed) == due and len(closed) == len(due)
    again = state.run_closed_sessions(spark, landing, f"{out}-closed", f"{ckpt}-closed")
    assert again.count() == len(due)
