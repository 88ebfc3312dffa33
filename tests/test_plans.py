"""Physical plans: pruned scans, checked broadcasts, no Python in the hot path, bounded scans."""

from aeroframe.plans import bookings, routes
from aeroframe.plans.destination_report import destination_report


def _plan(df):
    """The executed plan's text; with adaptive execution, its final plan only."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_report_broadcasts_airports_and_runs_no_python(spark, small_folder):
    report = destination_report(spark, small_folder)
    report.collect()
    plan = _plan(report)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_scans_bookings_twice_at_most(spark, small_folder):
    report = destination_report(spark, small_folder)
    report.collect()
    plan = _plan(report)
    assert plan.count("booking_events.parquet") <= 2


def test_route_scan_reads_only_needed_fields(spark, small_folder):
    df = routes.codeshare_flights(spark, small_folder)
    df.collect()
    plan = _plan(df)
    read_schema = plan[plan.index("ReadSchema"):]
    assert "passengersList" not in read_schema.split("]")[0]


def test_selection_filters_products_before_the_passenger_fan_out(spark, small_folder):
    df = bookings.confirmed_departures(spark, small_folder)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The status filter sits below the passenger Generate (listed after it in the tree text).
    passenger_explode = plan.index("explode(")
    status_filter = plan.index("CONFIRMED")
    assert status_filter > passenger_explode


def test_report_scans_read_only_used_leaves(spark, small_folder):
    import re

    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df = destination_report(spark, small_folder)
        df.collect()
        schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", _plan(df))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    events_schemas = [s for s in schemas if "travelrecord" in s]
    assert events_schemas
    for schema in events_schemas:
        for unused in ("crid", "weight", "tattoo", "aircraftType", "bookingClass", "transportClass", "marketingAirline", "arrivalDate"):
            assert unused not in schema, (unused, schema)
