"""Queries over all bookings move few columns, few times: checked on their plans, on made-up bookings."""

import re

import pytest

from aeroframe import schemas
from aeroframe.operators import  profiling, state
from aeroframe.operators.graph import connected_components


@pytest.fixture()
def events(spark):
    people = [("30", None, "C1", "ADT", "1", "P1", None), ("-4", None, None, "CHD", "2", "P2", None)]
    flights = [(None, None, "CONFIRMED", None, None, ("2019-05-01T09:00:00Z", "2019-05-01T08:00:00Z", "AMS", "CDG", "KL", "KL"))]
    row = ("2019-01-01T00:00:00.000Z", ((("R1", "1", "TravelRecordCreated", None, people, flights),),))
    return spark.createDataFrame([row, row], schemas.BOOKING_EVENT)


def shuffles(rows):
    """The keys of every shuffle of the plan, before it runs."""
    plan = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    return re.findall(r"Exchange (?:hash|range)partitioning\((.*?), \d+\)", plan)


def test_copies_are_told_by_a_digest(events):
    found = profiling.duplicate_events(events)
    assert [(r.record_locator, r.copies) for r in found.collect()] == [("R1", 2)]
    assert not any("event#" in keys for keys in shuffles(found))


def test_latest_envelopes_meet_once(events):
    found = state.latest_envelopes(events)
    assert found.count() == 1
    assert len(shuffles(found)) == 1


def test_components_of_texts_keep_their_smallest_text(spark):
    nodes = spark.createDataFrame([(t,) for t in ("b", "a", "é", "Z", "c")], "id string")
    edges = spark.createDataFrame([("b", "é"), ("c", "b"), ("a", "a")], "src string, dst string")
    assert dict(connected_components(nodes, edges).select("id", "label").collect()) == {"a": "a", "b": "b", "c": "b", "é": "b", "Z": "Z"}
