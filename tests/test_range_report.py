"""Ranges answered from daily summaries stay within their error of the exact figures."""

import math
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aeroframe.operators.flatten import flatten_bookings
from aeroframe.operators.quality import age_stats, repair_ages
from aeroframe.operators.filters import confirmed_departures
from aeroframe.plans import inputs, range_report

RANGES = [("2019-01-01", "2019-06-30"), ("2018-01-01", "2019-12-31"), ("2019-03-04", "2019-03-05"), ("2019-03-04", "2019-03-04"), ("2019-05-01", "2019-04-01")]


def _check(found, events, days):
    """Compare a range with all of its rows."""
    kept = confirmed_departures(repair_ages(flatten_bookings(events), age_stats(events)), *days)
    exact = defaultdict(list)
    for r in kept.select("product_destination_airport", "passenger_uci", "passenger_age").collect():
        exact[r[0]].append(r[1:])
    found = {r.destination: r for r in found.collect()}
    assert set(found) == set(exact)
    for destination, rows in exact.items():
        got, people = found[destination], len({u for u, _ in rows if u is not None})
        ages = sorted(a for _, a in rows if a is not None)
        assert got.rows == len(rows)
        assert abs(got.passengers - people) <= (3 if people < 60 else 0.05 * people)
        assert got.avg_age == pytest.approx(sum(ages) / len(ages)) if ages else got.avg_age is None
        if ages:
            # The repaired ages are summed in another order, so their last digits differ.
            low, high = bisect_left(ages, got.median_age - 1e-9) + 1, bisect_right(ages, got.median_age + 1e-9)
            middle = math.ceil(len(ages) / 2)
            assert low <= high and max(low - middle, middle - high, 0) <= max(1, 0.02 * len(ages))


def test_ranges_are_right_after_several_loads(spark, small_folder, scratch_dir):
    events = inputs.events(spark, small_folder)
    late = F.pmod(F.xxhash64("timestamp"), F.lit(3)) == 0
    path = os.path.join(scratch_dir, "summaries")
    range_report.add_summaries(events.where(~late | late.isNull()), path, "first")
    for _ in range(2):
        range_report.add_summaries(events.where(late), path, "late")
    for days in RANGES:
        _check(range_report.any_range(spark, path, *days), events, days)


def test_odd_rows(spark, odd_folder):
    for days in RANGES[:2]:
        _check(range_report.any_range_report(spark, odd_folder, *days), inputs.events(spark, odd_folder), days)


def test_no_booking_is_read_for_a_range(spark, small_folder):
    found = range_report.any_range_report(spark, small_folder)
    assert all("summaries" in file for file in found.inputFiles())
