"""Passenger-level analytics: types, group bookings, frequent travellers and trip histories.

One placeholder passenger id holds a large share of all entries. Every
per-passenger aggregate here is a grouped aggregation with partial
aggregation, and distinct counts group by (passenger, value) first, so the
placeholder's rows are spread over many tasks before they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroframe import schemas
from aeroframe.functions.ages import parse_age
from aeroframe.functions.text import normalise_code
from aeroframe.functions.times import parse_record_time
from aeroframe.operators.filters import CONFIRMED
from aeroframe.operators.flatten import explode_leaves

TR = schemas.TRAVEL_RECORD_PATH


def passenger_type_profile(events: DataFrame) -> DataFrame:
    """Entries, distinct passengers and mean age per normalised passenger type."""
    entries = explode_leaves(events, f"{TR}.passengersList", {"passengerType": "passengerType", "uci": "uci", "age": "age"})
    return entries.groupBy(normalise_code(F.col("passengerType")).alias("passenger_type")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(F.col("uci")).alias("passengers"),
        F.avg(parse_age(F.col("age"))).alias("avg_age"),
    )


def group_bookings(events: DataFrame, min_passengers: int = 10) -> DataFrame:
    """Records with ``min_passengers`` or more passengers in some envelope.

    Group records are found with one aggregation; only their rows are then
    exploded for distinct passengers, first departure and destinations.
    """
    rows = events.select(
        F.col(f"{TR}.recordLocator").alias("locator"),
        F.col(f"{TR}.passengersList.uci").alias("ucis"),
        F.col(f"{TR}.productsList.flight.departureDate").alias("departures"),
        F.col(f"{TR}.productsList.flight.destinationAirport").alias("destinations"),
    ).where(F.col("locator").isNotNull())
    sizes = rows.groupBy("locator").agg(F.max(F.coalesce(F.size("ucis"), F.lit(0))).cast("int").alias("max_passengers"))
    big = sizes.where(F.col("max_passengers") >= min_passengers)
    members = rows.join(big.select("locator"), "locator", "left_semi")
    pax = members.select("locator", F.explode("ucis").alias("uci")).groupBy("locator").agg(
        F.count_distinct("uci").alias("distinct_uci")
    )
    flights = members.select("locator", F.explode(F.arrays_zip("departures", "destinations")).alias("f")).groupBy("locator").agg(
        F.min(parse_record_time(F.col("f.departures"))).alias("first_departure"),
        F.count_distinct(F.col("f.destinations")).alias("destinations"),
    )
    return (
        big.join(pax, "locator", "left")
        .join(flights, "locator", "left")
        .select(
            F.col("locator").alias("record_locator"),
            "max_passengers",
            F.coalesce("distinct_uci", F.lit(0)).alias("distinct_uci"),
            "first_departure",
            F.coalesce("destinations", F.lit(0)).alias("destinations"),
        )
    )


def _flight_columns(flat: DataFrame) -> list:
    """Columns identifying a flight: origin, destination, departure text and operating carrier."""
    return [F.col("product_origin_airport"), F.col("product_destination_airport"), F.col("departure_text"), F.col("product_operating_airline")]


def frequent_travellers(confirmed_flat: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` passenger ids with most distinct confirmed flights, ranked."""
    per_uci = (
        confirmed_flat.where(F.col("passenger_uci").isNotNull())
        .groupBy(F.col("passenger_uci").alias("uci"))
        .agg(
            F.count_distinct(*_flight_columns(confirmed_flat)).alias("flights"),
            F.count_distinct("locator").alias("records"),
        )
    )
    top = per_uci.orderBy(F.col("flights").desc(), F.col("uci").asc()).limit(n)
    # The window ranks the n rows the limit gathered.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("flights").desc(), F.col("uci").asc())).cast("int"))
    return ranked.select("rank", "uci", "flights", "records")


def passenger_trip_history(events: DataFrame) -> DataFrame:
    """Per passenger id: records, envelopes, and confirmed flights, destinations and departure span."""
    flight = f"{TR}.productsList"
    rows = events.select(
        F.col(f"{TR}.recordLocator").alias("locator"),
        F.array_distinct(F.col(f"{TR}.passengersList.uci")).alias("ucis"),
        F.col(f"{flight}.bookingStatus").alias("st"),
        F.col(f"{flight}.flight.originAirport").alias("o"),
        F.col(f"{flight}.flight.destinationAirport").alias("d"),
        F.col(f"{flight}.flight.departureDate").alias("t"),
        F.col(f"{flight}.flight.operatingAirline").alias("a"),
    )
    # Each id once per envelope row: "envelopes" counts rows, not entries.
    per_row = rows.select("locator", "st", "o", "d", "t", "a", F.explode("ucis").alias("uci")).where(F.col("uci").isNotNull())
    presence = per_row.groupBy("uci").agg(F.count_distinct("locator").alias("records"), F.count(F.lit(1)).alias("envelopes"))
    flown = per_row.select("uci", "o", "d", "t", "a", F.posexplode("st").alias("_pos", "status")).where(F.col("status") == CONFIRMED)
    flown = flown.select("uci", *[F.get(F.col(c), F.col("_pos")).alias(c) for c in ("o", "d", "t", "a")])
    trips = flown.groupBy("uci").agg(
        F.count_distinct("o", "d", "t", "a").alias("confirmed_flights"),
        F.count_distinct("d").alias("destinations"),
        F.min(parse_record_time(F.col("t"))).alias("first_departure"),
        F.max(parse_record_time(F.col("t"))).alias("last_departure"),
    )
    return presence.join(trips, "uci", "left").select(
        "uci",
        "records",
        "envelopes",
        F.coalesce("confirmed_flights", F.lit(0)).alias("confirmed_flights"),
        F.coalesce("destinations", F.lit(0)).alias("destinations"),
        "first_departure",
        "last_departure",
    )
