"""Identities, expiry, lost changes and rebooked seats on made-up bookings."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from aeroframe import schemas
from aeroframe.operators import identities
from aeroframe.operators.missing_envelopes import missing_envelopes
from aeroframe.operators.recapture import cancellation_recapture
from aeroframe.operators.state import numbered_envelopes
from aeroframe.plans.destination_report import destination_report


def _bookings(spark, rows):
    """Rows of (locator, number, event time, passengers as (tattoo, uci, crid), creation date, flight times)."""
    made = []
    for locator, number, time, people, created, flight in rows:
        listed = [dict(tattoo=t, uci=u, crid=c) for t, u, c in people]
        products = [dict(bookingStatus="CONFIRMED", flight=dict(departureDate=flight, arrivalDate=flight, originAirport="AMS", destinationAirport="X"))] if flight else None
        record = dict(recordLocator=locator, envelopNumber=number, creationDate=created, passengersList=listed, productsList=products)
        made.append(dict(timestamp=time, event=dict(DataElement=dict(travelrecord=record))))
    return spark.createDataFrame(made, schemas.BOOKING_EVENT)


def test_people_are_joined_by_any_shared_id(spark):
    rng = random.Random(4)
    people = [(f"R{rng.randrange(60)}", str(rng.randrange(1, 3)), rng.choice([None, "", "0" * 16, f"u{rng.randrange(30)}"]), rng.choice([None, " ", f"c{rng.randrange(30)}"])) for _ in range(110)]
    people += [("R1", None, "u1", None), (None, "1", "u1", "c1")]
    leader = {}

    def top(x):
        while leader.setdefault(x, x) != x:
            x = leader[x]
        return x

    whole = [(r, t, u.upper() if u and u != "0" * 16 else None, c.strip().upper() or None if c else None) for r, t, u, c in people if r and t]
    for record, number, uci, crid in whole:
        for other in filter(None, [uci, crid]):
            leader[top((record, number))] = top(other)
    expected = set()
    for record, number, _, _ in whole:
        same = [row for row in whole if top(row[:2]) == top((record, number))]
        ids = [min((row[i] for row in same if row[i]), default=None) for i in (2, 3)]
        expected.add((record, number, *ids, len({row[0] for row in same})))
    assert 3 < max(row[-1] for row in expected) < 60
    rows = [(r, "1", None, [(t, u, c)], None, None) for r, t, u, c in people]
    found = identities.passenger_identities(_bookings(spark, rows + rows[:9]))
    assert sorted(map(tuple, found.collect())) == sorted(expected, key=lambda row: row[:2])


def test_runs_of_missing_numbers(spark):
    time = "2019-01-0{}T00:00:00.000Z"
    rows = [("A", n, time.format(d), [], created, None) for n, d, created in [("4", 3, "2018-01-01T00:00:00Z"), ("5", 4, None), ("2000000000000", 5, None), ("0", 2, None)]]
    rows += [("B", "1", time.format(6), [], None, None), ("B", "2", time.format(7), [], None, None)]
    # Made-up damaged lines: quoted and bare numbers, one readable elsewhere, one half quoted, one without a comma.
    numbers = [("A", '"7"', ","), ("A", "8", ","), ("A", "5", ","), ("B", "5", ","), ("B", '"9', ","), ("B", "9", ""), ("C", "2", ",")]
    lines = spark.createDataFrame([(f'{{"recordLocator":"{r}","envelopNumber":{n}{end}',) for r, n, end in numbers] + [(None,), ("<html>",)], "line string")
    found = missing_envelopes(numbered_envelopes(_bookings(spark, rows)), lines)
    assert {(*r[:4], r.next_event_time and r.next_event_time.day, r.predates_data) for r in found.collect()} == {
        ("A", 1, 3, 0, 3, True),
        ("A", 6, 1999999999999, 2, 5, False),
        ("B", 3, 5, 1, None, False),
        ("C", 1, 2, 1, None, False),
    }


def test_rebooked_seats_against_comparing_all(spark):
    """Made-up seats with few passengers, routes and moments, so that window borders are hit."""
    rng = random.Random(2)
    flights, periods = [], []
    for n in range(300):
        first, second = sorted(rng.sample(range(1, 80), 2))
        cancelled, to, uci = rng.random() < 0.5, rng.choice(["X", "Y", None]), f"U{rng.randrange(15)}"
        flights.append((f"R{n}", uci, to, cancelled, first, second))
        states = [(1, "CONFIRMED", first, not cancelled), (2, "CANCELLED", second, True)]
        periods += [(f"R{n}", "AMS", to, "t", "KL", envelope, status, datetime.fromordinal(737000 + day), now) for envelope, status, day, now in states[: 1 + cancelled]]
    history = spark.createDataFrame(periods, "record_locator string, origin string, destination string, departure string, operating_airline string, from_envelope long, status string, valid_from timestamp, is_current boolean")
    envelopes = spark.createDataFrame([(r, u) for r, u, *_ in flights], "locator string, uci string").withColumn("tr", F.struct(F.array(F.struct("uci")).alias("passengersList")))
    for days in (0, 7):
        expected = {}
        for _, uci, to, cancelled, _, moment in flights:
            if cancelled:
                again = any(u == uci and t == to is not None and not c and abs(first - moment) <= days for _, u, t, c, first, _ in flights)
                seats, rebooked = expected.get(to, (0, 0))
                expected[to] = (seats + 1, rebooked + again)
        found = cancellation_recapture(history, envelopes, days).collect()
        assert {r.destination: (r.cancelled_seats, r.recaptured) for r in found} == expected
        assert 0 < sum(rebooked for _, rebooked in expected.values())
