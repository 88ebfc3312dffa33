"""Landing lines, CSV output and stream sources keep every value."""

import os

from aeroframe import schemas
from aeroframe.functions.text import envelope_number
from aeroframe.operators import feed
from aeroframe.plans import destination_report, inputs
from aeroframe.sources.files import EXACT_CSV, keep_spaces, read_airports_csv, write_report_csv
from aeroframe.sources.lines import is_json_object, parse_lines
from aeroframe.streaming.common import feed_stream, run_to_end
from oracle import as_bag


def test_only_a_single_object_is_an_object(spark):
    """Made-up lines; a record cut from a list or followed by anything is malformed."""
    valid = ['{"a":1}', ' {"a":{"b":[1]}} ', "{}", '{"a":-0.0}', '{"a":[1.5,-2e3 ]}', '{"a":"01 1.5"}']
    malformed = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[]", "null", '{"a":', "", " ", "5", '[{"a":1}]']
    malformed += ['{"a":1}]', '{"a":1}] junk', '{"a":1}][{', '{"a":1}],[{"end":""}', '{"a":1.50,2:3}', '{"a":1.5,"b":01}', '{1.5:2}', '{"a":1.5.2}', '{"a":-0.}', '{"a":.5}']
    rows = spark.createDataFrame([(x,) for x in valid + malformed], "line string")
    assert dict(map(tuple, rows.select("line", is_json_object("line")).collect())) == dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    assert {r.line for r in parse_lines(rows, keep=["line"]).where("NOT is_corrupt").collect()} == set(valid)
    assert feed.count_events(rows).first().corrupt_records == len(malformed)


def test_a_line_is_parsed_once(spark, small_folder):
    counted = feed.count_events(inputs.feed(spark, small_folder))
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_numbers_keep_their_text(spark):
    # A made-up envelope; the name of its record holds digits that must stay as they are.
    line = '{"timestamp":"x 1.50","event":{"DataElement":{"travelrecord":{"recordLocator":"A:2.50","envelopNumber":1.0,"passengersList":[{"age":34.50,"weight":1e2,"tattoo":7}]}}}}'
    row = parse_lines(spark.createDataFrame([(line,)], "line string")).first()
    record = row.event.DataElement.travelrecord
    assert (row.timestamp, record.recordLocator, record.envelopNumber) == ("x 1.50", "A:2.50", "1.0")
    assert (record.passengersList[0].age, record.passengersList[0].weight, record.passengersList[0].tattoo) == ("34.50", "1e2", "7")
    zero = parse_lines(spark.createDataFrame([('{"timestamp":-0}',)], "line string")).first()
    assert zero.timestamp == "-0"


def test_long_envelope_numbers_are_kept(spark):
    texts = ["0000000000000000000000012", "9223372036854775807", "99999999999999999999", "1.5"]
    rows = spark.createDataFrame([(t,) for t in texts], "n string").select(envelope_number("n")).collect()
    assert [r[0] for r in rows] == [12, 9223372036854775807, None, None]


def test_csv_keeps_spaces_in_codes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    write_report_csv(spark.createDataFrame([("DZR ", " x")], "a string, b string"), path)
    assert tuple(spark.read.option("header", "true").csv(path).first()) == ("DZR ", " x")


def test_airport_file_keeps_every_value(spark, scratch_dir):
    path = os.path.join(scratch_dir, "airports.dat")
    values = ["1", None, "", " x ", 'say "hi"', "a,b", "back\\", "two\nlines", "\\N", "é", '"', "\\\"", "x", "y"]
    row = spark.createDataFrame([values], schemas.AIRPORTS)
    keep_spaces(row.write).option("escape", '"').csv(path)
    assert list(read_airports_csv(spark, path, **EXACT_CSV).first()) == values


def test_report_runs_from_text_files_on_the_command_line(spark, small_folder, scratch_dir):
    inputs.events(spark, small_folder).write.json(f"{scratch_dir}/in/bookings/booking.json")
    with open(f"{scratch_dir}/in/bookings/booking.json/part-cut.json", "w") as f:
        f.write('{"timestamp": "2019-')  # made up: a line cut off while it was sent
    keep_spaces(inputs.airports(spark, small_folder).write).option("escape", '"').csv(f"{scratch_dir}/in/airports/airports.dat")
    days = ["--start_date", "2018-01-01", "--end_date", "2019-12-31"]
    destination_report.main(["--input_path", f"{scratch_dir}/in", "--input_format", "text", *days, "--output_path", f"{scratch_dir}/out"])
    expected = destination_report.destination_report(spark, small_folder)
    got = spark.read.schema(expected.schema).options(header="true", **EXACT_CSV).csv(f"{scratch_dir}/out/report")
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_stream_reads_files_and_folders_by_any_path(spark, small_folder, scratch_dir):
    source = os.path.join(small_folder, "booking_feed.parquet")
    lines = spark.read.schema(schemas.BOOKING_FEED).parquet(source)
    folder = os.path.join(scratch_dir, "booking_feed.parquet")
    lines.repartition(2).write.parquet(folder)
    for number, path in enumerate([source, folder, f"file://{folder}", f"{folder}/"]):
        out = os.path.join(scratch_dir, f"out{number}")
        writer = feed_stream(spark, path).writeStream.format("parquet").option("checkpointLocation", f"{out}-checkpoint")
        run_to_end(writer.trigger(availableNow=True).start(out))
        assert spark.read.parquet(out).count() == lines.count()
