"""Current state of booking records and flights across envelopes.

Each record (``recordLocator``) receives numbered envelopes; every envelope
repeats the whole record. These operators reduce envelopes to the latest state
with grouped aggregations only (partial aggregation before every shuffle), so
a record with very many envelopes never has to sit whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe import schemas
from aeroframe.functions.text import envelope_number, normalise_code, row_digest
from aeroframe.functions.times import parse_event_time
from aeroframe.operators.flatten import explode_leaves

TR = schemas.TRAVEL_RECORD_PATH

# Flight identity inside a record: the exact texts of these flight fields.
FLIGHT_KEY = ["origin", "destination", "departure", "operating_airline"]


def numbered_envelopes(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Envelopes with ``locator``, integer ``envelope``, ``event_time`` and ``tr``.

    Rows with a NULL locator or a non-integer envelope number are dropped.
    """
    keep = list(keep or [])
    rows = events.select(
        *keep,
        F.col(f"{TR}.recordLocator").alias("locator"),
        envelope_number(F.col(f"{TR}.envelopNumber")).alias("envelope"),
        parse_event_time(F.col("timestamp")).alias("event_time"),
        F.col(TR).alias("tr"),
    )
    return rows.where(F.col("locator").isNotNull() & F.col("envelope").isNotNull())


def list_size(col: Column) -> Column:
    """Number of entries of an array; a NULL array counts 0."""
    return F.greatest(F.coalesce(F.size(col), F.lit(0)), F.lit(0))


def confirmed_count(statuses: Column) -> Column:
    """Entries of a status array (``productsList.bookingStatus``) that, trimmed and upper-cased, read CONFIRMED."""
    return F.size(F.filter(statuses, lambda s: normalise_code(s) == "CONFIRMED"))


def record_state(envelopes: DataFrame) -> DataFrame:
    """One row per record: latest envelope, envelope count, event-time span and latest counts.

    Counts of the latest envelope are the largest among the rows holding it.
    When the input has a boolean ``from_feed`` column, ``updated_by_feed`` is
    added: a feed envelope has a higher number than every landed one, or the
    record has no landed envelope.
    """
    with_source = "from_feed" in envelopes.columns
    source_aggs = []
    if with_source:
        source_aggs = [F.max(F.col("from_feed")).alias("from_feed"), F.max(~F.col("from_feed")).alias("from_events")]
    per_envelope = envelopes.groupBy("locator", "envelope").agg(
        # Counts come from one leaf per list, so the scan reads no other fields.
        F.max(list_size(F.col("tr.passengersList.uci"))).alias("passengers"),
        F.max(list_size(F.col("tr.productsList.bookingStatus"))).alias("flights"),
        F.max(F.coalesce(confirmed_count(F.col("tr.productsList.bookingStatus")), F.lit(0))).alias("confirmed_flights"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        *source_aggs,
    )
    record_aggs = []
    out = []
    if with_source:
        top_feed = F.max(F.when(F.col("from_feed"), F.col("envelope")))
        top_landed = F.max(F.when(F.col("from_events"), F.col("envelope")))
        record_aggs = [(top_feed.isNotNull() & (top_landed.isNull() | (top_feed > top_landed))).alias("updated_by_feed")]
        out = ["updated_by_feed"]
    latest = F.max(F.struct("envelope", "passengers", "flights", "confirmed_flights"))
    state = per_envelope.groupBy("locator").agg(
        latest.alias("latest"),
        F.count(F.lit(1)).alias("envelopes"),
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"),
        *record_aggs,
    )
    return state.select(
        F.col("locator").alias("record_locator"),
        F.col("latest.envelope").alias("latest_envelope"),
        F.col("envelopes").cast("long"),
        "first_event_time",
        "last_event_time",
        F.col("latest.passengers").cast("int").alias("passengers"),
        F.col("latest.flights").cast("int").alias("flights"),
        F.col("latest.confirmed_flights").cast("int").alias("confirmed_flights"),
        *out,
    )


def latest_record_state(events: DataFrame) -> DataFrame:
    """Per record: latest envelope, envelopes, first and last event time, and latest counts."""
    return record_state(numbered_envelopes(events))


def merged_record_state(events: DataFrame, feed_envelopes: DataFrame) -> DataFrame:
    """Record state over landed envelopes and feed envelopes together, with ``updated_by_feed``."""
    landed = numbered_envelopes(events).withColumn("from_feed", F.lit(False))
    fed = numbered_envelopes(feed_envelopes).withColumn("from_feed", F.lit(True))
    return record_state(landed.unionByName(fed))


def flight_entries(envelopes: DataFrame) -> DataFrame:
    """One row per product entry with a flight: record, envelope, flight key and normalised status."""
    products = explode_leaves(
        envelopes,
        "tr.productsList",
        {
            "has_flight": "flight",
            "origin": "flight.originAirport",
            "destination": "flight.destinationAirport",
            "departure": "flight.departureDate",
            "operating_airline": "flight.operatingAirline",
            "status": "bookingStatus",
        },
        {"locator": F.col("locator"), "envelope": F.col("envelope")},
    )
    return products.where(F.col("has_flight").isNotNull()).select(
        "locator", "envelope", *FLIGHT_KEY, normalise_code(F.col("status")).alias("status")
    )


def flight_envelope_status(envelopes: DataFrame) -> DataFrame:
    """Per flight and envelope number: the greatest normalised status given there."""
    return flight_entries(envelopes).groupBy("locator", *FLIGHT_KEY, "envelope").agg(F.max("status").alias("status"))


def latest_segment_status(events: DataFrame) -> DataFrame:
    """Per flight of a record: the highest envelope listing it and its status there."""
    statuses = flight_envelope_status(numbered_envelopes(events))
    latest = statuses.groupBy("locator", *FLIGHT_KEY).agg(F.max(F.struct("envelope", "status")).alias("latest"))
    return latest.select(
        F.col("locator").alias("record_locator"),
        *FLIGHT_KEY,
        F.col("latest.envelope").alias("latest_envelope"),
        F.col("latest.status").alias("latest_status"),
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Counts of status changes between successive envelopes of the same flight.

    Successive numbers are found with a window over one flight's envelopes,
    which are few: a flight's history, not a record's or a passenger's.
    """
    statuses = flight_envelope_status(numbered_envelopes(events)).withColumn("status", F.coalesce("status", F.lit("NULL")))
    order = Window.partitionBy("locator", *FLIGHT_KEY).orderBy("envelope")
    pairs = statuses.select(F.lag("status").over(order).alias("from_status"), F.col("status").alias("to_status"))
    return pairs.where(F.col("from_status").isNotNull()).groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def _first_last(statuses: DataFrame) -> DataFrame:
    st = F.col("status")
    env = F.col("envelope")
    return statuses.groupBy("locator", *FLIGHT_KEY).agg(
        F.min(F.when(st == "CONFIRMED", env)).alias("first_confirmed"),
        F.max(F.when(st == "CONFIRMED", env)).alias("last_confirmed"),
        F.max(F.when(st == "CANCELLED", env)).alias("last_cancelled"),
        F.min(F.when(st.isin("WAITINGLIST", "ONREQUEST"), env)).alias("first_pending"),
    )


def _entry_statuses(events: DataFrame) -> DataFrame:
    return flight_entries(numbered_envelopes(events)).select("locator", *FLIGHT_KEY, "envelope", "status")


def cancellation_by_destination(events: DataFrame) -> DataFrame:
    """Per destination: flights confirmed at some envelope, and how many a later envelope cancels."""
    flights = _first_last(_entry_statuses(events)).where(F.col("first_confirmed").isNotNull())
    cancelled = F.coalesce(F.col("last_cancelled") > F.col("first_confirmed"), F.lit(False))
    per_dest = flights.groupBy("destination").agg(
        F.count(F.lit(1)).alias("confirmed_flights"), F.count_if(cancelled).alias("cancelled_later")
    )
    return per_dest.withColumn("cancel_rate", F.col("cancelled_later") / F.col("confirmed_flights"))


def waitlist_conversion(events: DataFrame) -> DataFrame:
    """Per operating carrier: waitlisted or on-request flights, and how many a later envelope confirms."""
    flights = _first_last(_entry_statuses(events)).where(F.col("first_pending").isNotNull())
    converted = F.coalesce(F.col("last_confirmed") > F.col("first_pending"), F.lit(False))
    per_carrier = flights.groupBy(normalise_code(F.col("operating_airline")).alias("operating_airline")).agg(
        F.count(F.lit(1)).alias("pending_flights"), F.count_if(converted).alias("converted")
    )
    return per_carrier.withColumn("conversion_rate", F.col("converted") / F.col("pending_flights"))


def envelope_activity(events: DataFrame) -> DataFrame:
    """How many records receive each number of distinct envelopes."""
    per_record = numbered_envelopes(events).groupBy("locator").agg(F.count_distinct("envelope").alias("envelopes"))
    return per_record.groupBy("envelopes").agg(F.count(F.lit(1)).alias("records"))


def latest_envelopes(events: DataFrame) -> DataFrame:
    """Distinct envelope rows holding the highest envelope number of their record.

    Rows meet their record's others once. Copies are told by a digest taken before,
    so a query moves only the fields that it reads.
    """
    numbered = events.select(
        "*", F.col(f"{TR}.recordLocator").alias("_locator"), envelope_number(F.col(f"{TR}.envelopNumber")).alias("_envelope"), row_digest(*events.columns).alias("_digest")
    ).where(F.col("_locator").isNotNull() & F.col("_envelope").isNotNull())
    top = F.max("_envelope").over(Window.partitionBy("_locator"))
    copy = F.row_number().over(Window.partitionBy("_locator", "_digest").orderBy("_envelope"))
    latest = numbered.withColumn("_top", top).where("_envelope = _top").withColumn("_copy", copy).where("_copy = 1")
    return latest.select(*events.columns)


# What the record state needs of an envelope.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("locator", T.StringType()),
        T.StructField("envelope", T.LongType()),
        T.StructField("passengers", T.IntegerType()),
        T.StructField("flights", T.IntegerType()),
        T.StructField("confirmed_flights", T.IntegerType()),
        T.StructField("first_event_time", T.TimestampType()),
        T.StructField("last_event_time", T.TimestampType()),
        T.StructField("from_feed", T.BooleanType()),
    ]
)


def envelope_partials(envelopes: DataFrame, from_feed: bool) -> DataFrame:
    """Per (record, envelope number): largest counts and event-time span of these envelopes."""
    numbered = numbered_envelopes(envelopes)
    return numbered.groupBy("locator", "envelope").agg(
        F.max(list_size(F.col("tr.passengersList.uci"))).cast("int").alias("passengers"),
        F.max(list_size(F.col("tr.productsList.bookingStatus"))).cast("int").alias("flights"),
        F.max(F.coalesce(confirmed_count(F.col("tr.productsList.bookingStatus")), F.lit(0))).cast("int").alias("confirmed_flights"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.lit(from_feed).alias("from_feed"),
    )


def merged_partials(partials: DataFrame) -> DataFrame:
    """Partials of the same record, envelope and source folded into one row."""
    keys = ["locator", "envelope", "from_feed"]
    folded = partials.groupBy(*keys).agg(*[(F.min if c == "first_event_time" else F.max)(c).alias(c) for c in ENVELOPE_SCHEMA.names if c not in keys])
    return folded.select(*ENVELOPE_SCHEMA.names)


def state_from_partials(partials: DataFrame) -> DataFrame:
    """The per-record state from envelope partials of landed and feed envelopes."""
    per_env = partials.groupBy("locator", "envelope").agg(
        F.max("passengers").alias("passengers"),
        F.max("flights").alias("flights"),
        F.max("confirmed_flights").alias("confirmed_flights"),
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"),
        F.max("from_feed").alias("from_feed"),
        F.max(~F.col("from_feed")).alias("from_events"),
    )
    top_feed = F.max(F.when(F.col("from_feed"), F.col("envelope")))
    top_landed = F.max(F.when(F.col("from_events"), F.col("envelope")))
    state = per_env.groupBy("locator").agg(
        F.max(F.struct("envelope", "passengers", "flights", "confirmed_flights")).alias("latest"),
        F.count(F.lit(1)).alias("envelopes"),
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"),
        (top_feed.isNotNull() & (top_landed.isNull() | (top_feed > top_landed))).alias("updated_by_feed"),
    )
    return state.select(
        F.col("locator").alias("record_locator"),
        F.col("latest.envelope").alias("latest_envelope"),
        F.col("envelopes").cast("long"),
        "first_event_time",
        "last_event_time",
        F.col("latest.passengers").alias("passengers"),
        F.col("latest.flights").alias("flights"),
        F.col("latest.confirmed_flights").alias("confirmed_flights"),
        "updated_by_feed",
    )
