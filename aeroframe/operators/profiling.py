"""Data-quality profiles of the booking envelopes and the airport list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe import schemas
from aeroframe.functions.ages import age_class, out_of_range, parse_age, parse_number
from aeroframe.functions.text import NULL_MARKER, is_missing_text, row_digest, strip_space
from aeroframe.functions.times import parse_event_time, parse_record_time
from aeroframe.operators.flatten import explode_leaves

TR = schemas.TRAVEL_RECORD_PATH

# Quality classes of a passenger age text, in report order.
AGE_CLASSES = ["missing", "not_a_number", "negative", "over_120", "in_range"]


def _passengers(events: DataFrame, *fields: str) -> DataFrame:
    """Passenger entries as a struct ``p`` of the named fields, with record locator and envelope number."""
    rows = explode_leaves(
        events,
        f"{TR}.passengersList",
        {f: f for f in fields},
        {"locator": F.col(f"{TR}.recordLocator"), "envelope": F.col(f"{TR}.envelopNumber")},
    )
    return rows.select("locator", "envelope", F.struct(*fields).alias("p"))


def age_quality_summary(events: DataFrame) -> DataFrame:
    """Passenger entries and distinct ids per age quality class; all five classes always appear."""
    counted = (
        _passengers(events, "age", "uci")
        .groupBy(age_class(F.col("p.age")).alias("age_class"))
        .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct(F.col("p.uci")).alias("distinct_uci"))
    )
    classes = events.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in AGE_CLASSES])).alias("age_class"))
    return classes.join(F.broadcast(counted), "age_class", "left").select(
        "age_class",
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        F.coalesce("distinct_uci", F.lit(0)).cast("long").alias("distinct_uci"),
    )


def out_of_range_ages(events: DataFrame) -> DataFrame:
    """Passenger entries whose age is below 0 or above 120, with their record and envelope."""
    age = parse_age(F.col("p.age"))
    return (
        _passengers(events, "age", "tattoo", "uci")
        .where(out_of_range(age))
        .select(
            F.col("locator").alias("record_locator"),
            F.col("envelope").alias("envelop_number"),
            F.col("p.tattoo").alias("tattoo"),
            F.col("p.uci").alias("uci"),
            F.col("p.age").alias("age_text"),
            age.alias("age"),
        )
    )


def _failures(values: Column, parser) -> tuple[Column, Column]:
    """(nulls, unparseable) counts over the entries of an array of texts."""
    nulls = F.size(F.filter(values, lambda v: v.isNull()))
    bad = F.size(F.filter(values, lambda v: v.isNotNull() & parser(v).isNull()))
    return nulls, bad


def timestamp_parse_failures(events: DataFrame) -> DataFrame:
    """Per time field: values seen, NULL values, and values that fail the field's strict pattern.

    One pass over the envelopes: product-level fields are counted inside each
    row with array functions instead of exploding the products.
    """
    ts = F.col("timestamp")
    created = F.col(f"{TR}.creationDate")
    # Leaf arrays: one value per product entry, NULL where the flight is NULL.
    departures = F.col(f"{TR}.productsList.flight.departureDate")
    arrivals = F.col(f"{TR}.productsList.flight.arrivalDate")
    dep_nulls, dep_bad = _failures(departures, parse_record_time)
    arr_nulls, arr_bad = _failures(arrivals, parse_record_time)
    n_products = F.coalesce(F.size(departures), F.lit(0))
    n_products = F.greatest(n_products, F.lit(0))

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(F.coalesce(c, F.lit(0))), F.lit(0)).cast("long")

    sums = events.agg(
        F.count(F.lit(1)).alias("ts_values"),
        F.count_if(ts.isNull()).alias("ts_nulls"),
        F.count_if(ts.isNotNull() & parse_event_time(ts).isNull()).alias("ts_bad"),
        F.count_if(created.isNull()).alias("cr_nulls"),
        F.count_if(created.isNotNull() & parse_record_time(created).isNull()).alias("cr_bad"),
        total(n_products).alias("pr_values"),
        total(dep_nulls).alias("dep_nulls"),
        total(dep_bad).alias("dep_bad"),
        total(arr_nulls).alias("arr_nulls"),
        total(arr_bad).alias("arr_bad"),
    )
    rows = F.array(
        F.struct(F.lit("timestamp").alias("field"), F.col("ts_values").alias("values"), F.col("ts_nulls").alias("nulls"), F.col("ts_bad").alias("unparseable")),
        F.struct(F.lit("creationDate").alias("field"), F.col("ts_values").alias("values"), F.col("cr_nulls").alias("nulls"), F.col("cr_bad").alias("unparseable")),
        F.struct(F.lit("departureDate").alias("field"), F.col("pr_values").alias("values"), F.col("dep_nulls").alias("nulls"), F.col("dep_bad").alias("unparseable")),
        F.struct(F.lit("arrivalDate").alias("field"), F.col("pr_values").alias("values"), F.col("arr_nulls").alias("nulls"), F.col("arr_bad").alias("unparseable")),
    )
    return sums.select(F.inline(rows)).select(
        "field", F.col("values").cast("long"), F.col("nulls").cast("long"), F.col("unparseable").cast("long")
    )


def unknown_destinations(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Destination codes that match no airport ``iata`` exactly, with flights and records carrying them."""
    codes = airports.where(F.col("iata").isNotNull()).select(F.col("iata").alias("destination")).distinct()
    entries = explode_leaves(
        events, f"{TR}.productsList", {"destination": "flight.destinationAirport"}, {"locator": F.col(f"{TR}.recordLocator")}
    ).where(F.col("destination").isNotNull())
    return (
        entries.join(codes, "destination", "left_anti")
        .groupBy("destination")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_distinct("locator").alias("records"))
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Envelopes delivered more than once as identical rows, with their number of copies."""
    shown = events.select(
        F.col(f"{TR}.recordLocator").alias("record_locator"),
        F.col(f"{TR}.envelopNumber").alias("envelop_number"),
        F.col("timestamp"),
        row_digest("timestamp", "event").alias("digest"),
    )
    copies = shown.groupBy(*shown.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") >= 2).drop("digest")


_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_upper(text: Column) -> Column:
    """Upper-case ASCII letters only."""
    return F.translate(text, _LOWER, _UPPER)


def uci_spelling_variants(events: DataFrame) -> DataFrame:
    """Passenger ids with several raw spellings that differ only by case or surrounding white space."""
    raw = _passengers(events, "uci").select(F.col("p.uci").alias("uci")).where(F.col("uci").isNotNull())
    canonical = ascii_upper(strip_space(F.col("uci")))
    return (
        raw.withColumn("canonical_uci", canonical)
        .where(F.col("canonical_uci") != "")
        .groupBy("canonical_uci")
        .agg(F.count_distinct("uci").alias("spellings"), F.count(F.lit(1)).alias("entries"))
        .where(F.col("spellings") >= 2)
    )


def _number(text: Column) -> Column:
    """A decimal number text as a double; NULL when missing or not a number."""
    return F.when(~is_missing_text(text), parse_number(text))


def clean_airports(airports: DataFrame) -> DataFrame:
    """The airport list typed: missing markers to NULL, coordinates and offsets as doubles, altitude as int."""

    def text(name: str, alias: str | None = None) -> Column:
        c = F.col(name)
        return F.when(~is_missing_text(c), c).alias(alias or name)

    altitude = strip_space(F.col("altitude"))
    return airports.select(
        text("airport_id"),
        text("name"),
        text("city"),
        text("country"),
        text("iata"),
        text("icao"),
        _number(F.col("latitude")).alias("latitude"),
        _number(F.col("longitude")).alias("longitude"),
        F.when(altitude.rlike(r"^[+-]?\d+$"), altitude.try_cast("int")).alias("altitude"),
        _number(F.col("timezone")).alias("timezone"),
        text("dst"),
        text("tz_database_time_zone", "tz_name"),
        text("type"),
        text("source"),
    )


def _present_code(iata: Column) -> Column:
    return iata.isNotNull() & (iata != "") & (iata != NULL_MARKER)


def airport_code_conflicts(airports: DataFrame) -> DataFrame:
    """Codes held by two or more airport rows: row count, distinct countries and the airport ids."""
    return (
        airports.where(_present_code(F.col("iata")))
        .groupBy("iata")
        .agg(
            F.count(F.lit(1)).alias("airport_rows"),
            F.count_distinct("country").alias("countries"),
            F.sort_array(F.collect_list("airport_id")).alias("airport_ids"),
        )
        .where(F.col("airport_rows") >= 2)
    )


def airport_quality(airports: DataFrame) -> DataFrame:
    """Airport rows with at least one issue, and their issues in a fixed order."""
    present = _present_code(F.col("iata"))
    shared = (
        airports.where(present)
        .groupBy("iata")
        .agg(F.count(F.lit(1)).alias("holders"))
        .where(F.col("holders") >= 2)
        .select("iata", F.lit(True).alias("shared"))
    )
    lat = _number(F.col("latitude"))
    lon = _number(F.col("longitude"))
    issues = F.array(
        F.when(~present, F.lit("iata_missing")),
        F.when(present & ~F.col("iata").rlike("^[A-Z]{3}$"), F.lit("iata_malformed")),
        F.when(F.coalesce(F.col("shared"), F.lit(False)), F.lit("iata_shared")),
        F.when(
            F.coalesce(~lat.between(-90.0, 90.0), F.lit(True)) | F.coalesce(~lon.between(-180.0, 180.0), F.lit(True)),
            F.lit("coordinates_invalid"),
        ),
        F.when(is_missing_text(F.col("timezone")) | is_missing_text(F.col("tz_database_time_zone")), F.lit("timezone_missing")),
    )
    flagged = airports.join(shared, "iata", "left").select(
        "airport_id", "iata", F.filter(issues, lambda x: x.isNotNull()).alias("issues")
    )
    return flagged.where(F.size("issues") > 0)
