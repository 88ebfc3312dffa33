"""Status periods, double bookings and distances on made-up bookings."""

import pytest
from pyspark.sql import functions as F

from aeroframe import schemas
from aeroframe.operators import flight_history
from aeroframe.operators.state import numbered_envelopes


def _envelopes(spark, rows):
    """Rows of (locator, number, day of the event, passenger ids, flights as (destination, departure hour, arrival hour, status))."""
    made = []
    for locator, number, day, people, flights in rows:
        products = [(None, None, s, None, None, (f"2019-05-01T{b:02}:00:00Z", f"2019-05-01T{a:02}:00:00Z", "AMS", d, None, "KL")) for d, a, b, s in flights]
        record = (locator, str(number), None, None, [(None,) * 5 + (u, None) for u in people], products)
        made.append((day and f"2019-01-{day:02}T00:00:00.000Z", ((record,),)))
    return numbered_envelopes(spark.createDataFrame(made, schemas.BOOKING_EVENT))


def test_periods_follow_the_numbers_and_time_never_runs_back(spark):
    held, cancelled = [("X", 8, 9, "Confirmed")], [("X", 8, 9, "CANCELLED")]
    rows = [("A", 1, 5, ["u"], held), ("A", 2, 3, ["u", "v"], held), ("A", 3, 4, ["u"], cancelled), ("A", 4, 9, ["u"], []), ("A", 5, None, ["u"], held)]
    expected = [(1, "CONFIRMED", 2, 5, 5, False), (3, "CANCELLED", 1, 5, 9, False), (5, "CONFIRMED", 1, 9, None, True)]
    for repeated in (rows, rows[::-1] + rows):
        history = flight_history.flight_status_history(_envelopes(spark, repeated)).orderBy("from_envelope").collect()
        assert [(r.from_envelope, r.status, r.passengers, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in history] == expected


def test_distance(spark):
    points = [(0.0, 0.0, 0.0, 180.0, 20015.0868), (52.3086, 4.7639, 40.6398, -73.7789, 5847.7), (1.0, 1.0, 1.0, 1.0, 0.0), (None, 1.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(points, "a double, b double, c double, d double, km double")
    for row in df.withColumn("found", flight_history.great_circle_km(*map(F.col, "abcd"))).collect():
        assert row.found == pytest.approx(row.km, rel=1e-3) if row.km is not None else row.found is None
