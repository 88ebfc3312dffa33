"""The whole job from JSON-lines and CSV files, on hand-built lines with known results.

The bookings, passengers and airports below are made up for the test.
"""

import csv
import os

import pytest

from aeroframe.plans.destination_report import run
from aeroframe.sources.files import read_airports_csv, read_bookings_json

# Each line pins one rule; see the comments in EXPECTED.
LINES = [
    '{"timestamp":"2019-03-01T00:00:00.000Z","event":{"DataElement":{"travelrecord":{"attributeType":"t","creationDate":"2019-02-28T09:00:00Z","envelopNumber":1,"passengersList":[{"uci":"A","age":30,"category":"c","crid":"r","passengerType":"Adt","tattoo":1,"weight":1},{"uci":"B"}],"productsList":[{"bookingStatus":"CONFIRMED","aircraftType":"a","bookingClass":"Y","transportClass":"M","type":"p","flight":{"operatingAirline":"KL","marketingAirline":"AF","originAirport":"AMS","destinationAirport":"CDG","departureDate":"2019-04-01T08:00:00Z","arrivalDate":"2019-04-01T09:15:00Z"}},{"bookingStatus":"CONFIRMED","flight":{"operatingAirline":"KL","originAirport":"CDG","destinationAirport":"AMS","departureDate":"2019-04-08T18:00:00Z"}}]}}}}',
    '{"timestamp":"2019-03-05T10:00:00.000Z","event":{"DataElement":{"travelrecord":{"passengersList":[{"uci":"A","age":30}],"productsList":[{"bookingStatus":"CONFIRMED","flight":{"operatingAirline":"KL","originAirport":"AMS","destinationAirport":"CDG","departureDate":"2019-04-01T08:00:00Z"}}]}}}}',
    '{"timestamp":"2019-03-06T10:00:00.000Z","event":{"DataElement":{"travelrecord":{"passengersList":[{"uci":"B"}],"productsList":[{"bookingStatus":"CANCELLED","flight":{"operatingAirline":"KL","originAirport":"AMS","destinationAirport":"CDG","departureDate":"2019-04-01T08:00:00Z"}}]}}}}',
    '{"timestamp":"2019-03-31T00:00:00.000Z","event":{"DataElement":{"travelrecord":{"passengersList":[{"uci":"C","age":-5}],"productsList":[{"bookingStatus":"CONFIRMED","flight":{"operatingAirline":"KLC","originAirport":"RTM","destinationAirport":"DEL","departureDate":"2019-12-01T23:30:00Z"}}]}}}}',
    '{"timestamp":"2019-03-31T00:00:00.001Z","event":{"DataElement":{"travelrecord":{"passengersList":[{"uci":"D","age":50}],"productsList":[{"bookingStatus":"CONFIRMED","flight":{"operatingAirline":"KL","originAirport":"AMS","destinationAirport":"CDG","departureDate":"2019-04-01T08:00:00Z"}}]}}}}',
    '{"timestamp":"2019-03-10T10:00:00.000Z","event":{"DataElement":{"travelrecord":{"passengersList":[{"uci":"E","age":130}],"productsList":[{"bookingStatus":"CONFIRMED","flight":{"operatingAirline":"KL","originAirport":"EIN","destinationAirport":"ZZZ","departureDate":"2019-07-05T12:00:00Z"}}]}}}}',
    '{"timestamp":"2019-03-11T10:00:00.000Z","event":{"DataElement":{"travelrecord":{"passengersList":[{"uci":"F","age":20}],"productsList":[{"bookingStatus":"Confirmed","flight":{"operatingAirline":"KL","originAirport":"AMS","destinationAirport":"CDG","departureDate":"2019-04-01T08:00:00Z"}},{"bookingStatus":"CONFIRMED","flight":{"operatingAirline":"AF","marketingAirline":"KL","originAirport":"AMS","destinationAirport":"CDG","departureDate":"2019-04-01T08:00:00Z"}}]}}}}',
    '{"timestamp":"2019-03-12T10:00:00.000Z","event":{"DataElement":{"travelrecord":{"passengersList":[{"age":10}],"productsList":[{"bookingStatus":"CONFIRMED","flight":{"operatingAirline":"KL","originAirport":"AMS","destinationAirport":"CDG","departureDate":"soon"}}]}}}}',
    '{"timestamp":"2019-03-13T10:00:00.000Z","event":{"DataElement":{"travelrecord":{"passengersList":[],"productsList":[{"bookingStatus":"CONFIRMED","flight":{"operatingAirline":"KL","originAirport":"AMS","destinationAirport":"CDG","departureDate":"2019-04-01T08:00:00Z"}}]}}}}',
    '{"timestamp":"2019-03-14T10:00:00Z","event":{"DataElement":{"travelrecord":{"passengersList":[{"uci":"G","age":40}],"productsList":[{"bookingStatus":"CONFIRMED","flight":{"operatingAirline":"KL","originAirport":"AMS","destinationAirport":"CDG","departureDate":"2019-04-01T08:00:00Z"}}]}}}}',
    "{broken",
]

AIRPORTS = [
    '1,"Amsterdam Test","Amsterdam","Netherlands","AMS","EHAM",52.3,4.8,-11,1,"E","Europe/Amsterdam","airport","User"',
    '2,"Paris Test, North","Paris","France","CDG","LFPG",49.0,2.5,392,1,"E","Europe/Paris","airport","User"',
    '3,"Delhi Test","Delhi","India","DEL","VIDP",28.6,77.1,777,5.5,"N","Asia/Kolkata","airport","User"',
    '4,"No Code Field","Nowhere","France",,,45.0,3.0,100,1,"U",,"unknown","User"',
]

# With repair (ages -5 and 130 are out of range): mean of non-negative flat ages is 360 / 9 = 40.
EXPECTED = {
    ("CDG", "France", "Spring", "Monday"): (2, 100 / 3),  # A twice (30, 30) and B repaired to 40
    ("DEL", "India", "Winter", "Sunday"): (1, 40.0),  # end midnight included; KLC passes; -5 repaired
    ("ZZZ", None, "Summer", "Friday"): (1, 130.0),  # unknown destination keeps a NULL country
    ("CDG", "France", "Autumn", None): (0, 10.0),  # unparseable departure; NULL id is not counted
}

EXPECTED_NO_REPAIR = {
    ("CDG", "France", "Spring", "Monday"): (2, 30.0),
    ("CDG", "France", "Autumn", None): (0, 10.0),
}


def _write(folder, lines, airports):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "booking.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "airports.dat"), "w") as f:
        f.write("\n".join(airports) + "\n")


def _report(spark, folder, out):
    events = read_bookings_json(spark, os.path.join(folder, "booking.json"))
    airports = read_airports_csv(spark, os.path.join(folder, "airports.dat"))
    return run(spark, events, airports, out, "2019-03-01", "2019-03-31")


def _as_dict(rows):
    return {
        (r.product_destination_airport, r.country, r.season, r.day_of_week): (r.passenger_count, r.avg_age) for r in rows
    }


def _assert_report(got, expected):
    assert set(got) == set(expected)
    for key, (count, avg) in expected.items():
        assert got[key][0] == count
        assert got[key][1] == pytest.approx(avg)


def test_whole_job_with_age_repair(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    _write(folder, LINES, AIRPORTS)
    out = os.path.join(scratch_dir, "out")
    report = _report(spark, folder, out)
    _assert_report(_as_dict(report.collect()), EXPECTED)
    written = spark.read.option("header", True).csv(os.path.join(out, "report"))
    assert written.columns == ["product_destination_airport", "country", "season", "day_of_week", "passenger_count", "avg_age"]
    assert written.count() == 4


def test_whole_job_without_repair(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    _write(folder, [line for i, line in enumerate(LINES) if i not in (3, 5)], AIRPORTS)
    report = _report(spark, folder, os.path.join(scratch_dir, "out"))
    _assert_report(_as_dict(report.collect()), EXPECTED_NO_REPAIR)


def test_rerun_replaces_the_old_report(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    out = os.path.join(scratch_dir, "out")
    _write(folder, LINES, AIRPORTS)
    _report(spark, folder, out)
    _write(folder, [line for i, line in enumerate(LINES) if i not in (3, 5)], AIRPORTS)
    _report(spark, folder, out)
    rows = []
    report_dir = os.path.join(out, "report")
    for name in os.listdir(report_dir):
        if name.endswith(".csv"):
            with open(os.path.join(report_dir, name)) as f:
                rows += list(csv.DictReader(f))
    assert len(rows) == 2


def test_counts_of_the_file(spark, scratch_dir):
    from aeroframe.operators.flatten import flatten_bookings
    from aeroframe.operators.quality import age_stats

    folder = os.path.join(scratch_dir, "in")
    _write(folder, LINES, AIRPORTS)
    events = read_bookings_json(spark, os.path.join(folder, "booking.json")).cache()
    assert events.count() == 11
    assert events.where("_corrupt_record IS NOT NULL").count() == 1
    assert flatten_bookings(events).count() == 13
    stats = age_stats(events).first()
    assert stats.flat_rows == 13
    assert stats.out_of_range == 2
    assert stats.mean_age == pytest.approx(40.0)


def test_command_line_writes_the_report(spark, small_folder, scratch_dir):
    from aeroframe.plans.destination_report import destination_report, main

    out = os.path.join(scratch_dir, "cli")
    assert main(["--input_path", small_folder, "--start_date", "2018-01-01", "--end_date", "2019-12-31", "--output_path", out]) == 0
    written = spark.read.option("header", True).csv(os.path.join(out, "report"))
    assert written.count() == destination_report(spark, small_folder).count()
