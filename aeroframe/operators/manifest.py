"""The passenger list of every flight, from the current state of all records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.functions.ages import out_of_range, parse_age
from aeroframe.functions.text import normalise_code
from aeroframe.operators.double_bookings import known_uci
from aeroframe.operators.filters import CONFIRMED
from aeroframe.operators.flatten import explode_leaves
from aeroframe.operators.state import FLIGHT_KEY, flight_envelope_status


def current_travellers(envelopes: DataFrame) -> DataFrame:
    """The passengers of each record's highest envelope that lists any: passenger number and id, with type and valid age."""
    leaves = {"tattoo": "tattoo", "uci": "uci", "type": "passengerType", "age": "age"}
    entries = explode_leaves(envelopes, "tr.passengersList", leaves, {"locator": F.col("locator"), "envelope": F.col("envelope")})
    age = parse_age(F.col("age"))
    person = ["locator", "tattoo", "uci"]
    listed = entries.withColumn("uci", known_uci(F.col("uci"))).groupBy(*person, "envelope").agg(
        F.max(normalise_code(F.col("type"))).alias("passenger_type"), F.max(F.when(~out_of_range(age), age)).alias("age")
    )
    latest = listed.groupBy(*person).agg(F.max(F.struct("envelope", "passenger_type", "age")).alias("latest"))
    # One row per person: the window holds the people of one record, not its deliveries.
    newest = F.max("latest.envelope").over(Window.partitionBy("locator"))
    return latest.withColumn("newest", newest).where(F.col("latest.envelope") == F.col("newest")).select(*person, "latest.passenger_type", "latest.age")


def passenger_manifest(envelopes: DataFrame) -> DataFrame:
    """Who holds a confirmed seat: one row per flight whose latest status is confirmed and traveller of its record."""
    latest = flight_envelope_status(envelopes).groupBy("locator", *FLIGHT_KEY).agg(F.max(F.struct("envelope", "status")).alias("latest"))
    flights = latest.where(F.col("latest.status") == CONFIRMED).select("locator", *FLIGHT_KEY)
    return flights.join(current_travellers(envelopes), "locator").select(*FLIGHT_KEY, F.col("locator").alias("record_locator"), "tattoo", "uci", "passenger_type", "age")
