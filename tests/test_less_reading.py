"""Jobs read what they need, once."""

import logging
import os

import pytest

from aeroframe.operators.filters import envelopes_in_range
from aeroframe.operators.flatten import flatten_bookings
from aeroframe.plans import bookings, destination_report, feed, inputs, operators


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [operators.filter_event_range, bookings.confirmed_departures, destination_report.enrich_departures_table])
def test_the_date_range_reaches_the_scan(spark, odd_folder, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    days = "2019-03-01", "2019-03-31"
    found = job(spark, odd_folder, *days)
    pushed = "GreaterThanOrEqual(timestamp,2019-03-01T00:00:00.000Z), LessThanOrEqual(timestamp,2019-03-31T00:00:00.000Z)"
    assert pushed in _plan(found)


def test_text_range_keeps_all_rows_of_the_time_range(spark, small_folder):
    events = inputs.events(spark, small_folder)
    for days in [("2018-03-01", "2019-03-31"), ("2019-01-01", "2019-01-01"), ("2019-05-01", "2019-01-01")]:
        flat = bookings.confirmed_departures(spark, small_folder, *days)
        everything = bookings.select_confirmed(flatten_bookings(events), *days)
        assert flat.exceptAll(everything).isEmpty() and everything.exceptAll(flat).isEmpty()
        assert envelopes_in_range(events, *days).count() < events.count()


def test_records_are_counted_while_the_report_reads_them(spark, small_folder, scratch_dir, caplog):
    events = inputs.events(spark, small_folder)
    with caplog.at_level(logging.INFO):
        destination_report.run(spark, events, inputs.airports(spark, small_folder), scratch_dir, "2018-01-01", "2019-12-31")
        feed.load_feed(spark, small_folder, os.path.join(scratch_dir, "flat"))
        feed.run_report_from_feed(spark, small_folder, os.path.join(scratch_dir, "feed-report"))
    counts = feed.count_events(spark, small_folder).first()
    told = f"feed lines: {counts.records}, corrupt: {counts.corrupt_records}"
    assert f"read {events.count()} booking records" in caplog.text
    assert caplog.text.count(told) == 2
