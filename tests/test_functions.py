"""Column functions on small hand-built values, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeroframe.functions import (
    age_band,
    age_class,
    departure_season,
    departure_weekday,
    envelope_number,
    normalise_code,
    parse_age,
    parse_event_time,
    parse_record_time,
)
from aeroframe.sources.lines import is_json_object


def _values(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_event_time_is_strict(spark):
    got = _values(
        spark,
        ["2019-03-01T10:20:30.123Z", "2019-03-01T10:20:30Z", "2019-03-01T10:20:30.5Z", "2019-03-01T10:20:30.123+00:00",
         "2019-02-30T00:00:00.000Z", " 2019-03-01T10:20:30.123Z", "2019-03-01", "TBA", None],
        parse_event_time,
    )
    assert got[0] == dt.datetime(2019, 3, 1, 10, 20, 30, 123000)
    assert got[1:] == [None] * 8


def test_record_time_is_strict(spark):
    got = _values(spark, ["2019-12-01T23:30:00Z", "2019-12-01T23:30:00.000Z", "2019-12-01", "soon", None], parse_record_time)
    assert got == [dt.datetime(2019, 12, 1, 23, 30), None, None, None, None]


def test_age_text_to_number(spark):
    got = _values(spark, ["34", " 41", "34.5", "-5", "130", "n/a", "4O", "", " ", None, "+7", ".5"], parse_age)
    assert got == [34.0, 41.0, 34.5, -5.0, 130.0, None, None, None, None, None, 7.0, 0.5]


def test_age_classes(spark):
    got = _values(spark, [None, "n/a", "", "-1", "121", "0", "120", "34.5"], age_class)
    assert got == ["missing", "not_a_number", "not_a_number", "negative", "over_120", "in_range", "in_range", "in_range"]


def test_age_bands(spark):
    got = _values(spark, [None, -3.0, 11.9, 12.0, 17.99, 18.0, 44.5, 64.9, 65.0, 999.0], age_band, "double")
    assert got == ["unknown", "0-11", "0-11", "12-17", "12-17", "18-29", "30-44", "45-64", "65+", "65+"]


def test_seasons_and_weekdays(spark):
    days = [dt.datetime(2019, m, 1, 12) for m in range(1, 13)] + [None]
    seasons = _values(spark, days, departure_season, "timestamp")
    assert seasons == ["Winter", "Winter", "Spring", "Spring", "Spring", "Summer", "Summer", "Summer", "Autumn", "Autumn", "Autumn", "Winter", "Autumn"]
    weekdays = _values(spark, [dt.datetime(2019, 4, 1, 8), dt.datetime(2019, 12, 1, 23, 30), None], departure_weekday, "timestamp")
    assert weekdays == ["Monday", "Sunday", None]


def test_codes_and_envelope_numbers(spark):
    assert _values(spark, [" kl", "KL ", "Klc", None], normalise_code) == ["KL", "KL", "KLC", None]
    assert _values(spark, ["1", "12", "3.0", "x", None, "-2"], envelope_number) == [1, 12, None, None, None, -2]


def test_json_object_check(spark):
    # Made-up landing lines, some deliberately broken.
    lines = ['{"a": 1}', "{}", '{"event": "text"}', "null", "[]", "{broken", "<html>", "", '"text"', "{'a': 1}", '{"a": NaN}']
    got = _values(spark, lines, is_json_object)
    assert got == [True, True, True, False, False, False, False, False, False, False, False]


@pytest.mark.parametrize("text, expected", [("2019-03-31T00:00:00.000Z", True), ("2019-03-31T00:00:00.001Z", False)])
def test_end_day_midnight_is_inclusive(spark, text, expected):
    from aeroframe.operators.filters import event_in_range

    df = spark.createDataFrame([(text,)], "t string").select(parse_event_time(F.col("t")).alias("timestamp"))
    assert df.where(event_in_range("2019-03-01", "2019-03-31")).count() == (1 if expected else 0)
