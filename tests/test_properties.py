"""Properties of the report that hold for any input."""

from pyspark.sql import functions as F

from aeroframe.operators.flatten import flatten_bookings
from aeroframe.operators.quality import age_stats
from aeroframe.plans import inputs
from aeroframe.plans.destination_report import report_of
from oracle import as_bag


def test_doubling_the_input_leaves_the_report_unchanged(spark, odd_folder):
    events = inputs.events(spark, odd_folder)
    airports = inputs.airports(spark, odd_folder)
    once = report_of(events, airports).collect()
    twice = report_of(events.unionByName(events), airports).collect()
    assert as_bag(once) == as_bag(twice)


def test_partitioning_does_not_change_the_report(spark, odd_folder):
    events = inputs.events(spark, odd_folder)
    airports = inputs.airports(spark, odd_folder)
    base = report_of(events, airports).collect()
    spread = report_of(events.repartition(7), airports).collect()
    assert as_bag(base) == as_bag(spread)


def test_flat_rows_are_passengers_times_products(spark, odd_folder):
    events = inputs.events(spark, odd_folder)
    tr = "event.DataElement.travelrecord"
    expected = events.select(
        (F.coalesce(F.size(f"{tr}.passengersList"), F.lit(0)) * F.coalesce(F.size(f"{tr}.productsList"), F.lit(0))).alias("n")
    ).where(F.col("n") > 0).agg(F.sum("n")).first()[0]
    assert flatten_bookings(events).count() == expected
    assert age_stats(events).first().flat_rows == expected
