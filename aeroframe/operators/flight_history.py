"""Booked flights over time: periods of unchanged status, and what they say about any moment.

A record's envelopes are numbered; each lists the record's flights with their
status. Periods of one status, dated by the envelopes' event times, answer what was booked on
any past day, how bookings built up before departure, and how much is booked now.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from aeroframe.functions.ages import parse_number
from aeroframe.functions.text import normalise_code
from aeroframe.functions.times import parse_record_time
from aeroframe.operators.filters import CONFIRMED
from aeroframe.operators.state import FLIGHT_KEY, list_size

EARTH_RADIUS_KM = 6371
# Moments at which the booking curve is read, in days before departure.
CURVE_DAYS = (180, 90, 60, 30, 14, 7, 3, 0)


def listed_flights(envelopes: DataFrame, observed: Observation | None = None) -> DataFrame:
    """One row per flight entry of numbered ``envelopes``, and one without a flight for those that list none.

    ``observed`` gets the first and the last event time (``first``, ``last``) of all envelopes.
    """
    products = "tr.productsList"
    leaves = {"status": "bookingStatus", "flight": "flight", "origin": "flight.originAirport", "destination": "flight.destinationAirport"}
    leaves |= {"departure": "flight.departureDate", "operating_airline": "flight.operatingAirline"}
    arrays = envelopes.select(
        "locator", "envelope", "event_time", list_size(F.col("tr.passengersList.uci")).alias("passengers"), *[F.col(f"{products}.{path}").alias(f"_{n}") for n, path in leaves.items()]
    )
    if observed is not None:
        arrays = arrays.observe(observed, F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    rows = arrays.select("*", F.posexplode_outer("_status").alias("_at", "_text"))
    entry = {n: F.get(f"_{n}", F.col("_at")) for n in leaves}
    return rows.select(
        "locator", "envelope", "event_time", "passengers", *[entry[k].alias(k) for k in FLIGHT_KEY], entry["flight"].isNotNull().alias("has_flight"), normalise_code(entry["status"]).alias("status")
    )


def flight_status_history(envelopes: DataFrame, observed: Observation | None = None) -> DataFrame:
    """Periods of unchanged status of every flight of every record.

    A period starts with the first envelope (``from_envelope``) that gives the
    flight another status, at the latest event time of the record so far, and ends
    where the next one starts. ``passengers`` is the largest number the record had in the period.
    """
    key = ["locator", *FLIGHT_KEY]
    given = listed_flights(envelopes, observed).groupBy(*key, "has_flight", "envelope").agg(
        F.max("status").alias("status"), F.max("passengers").alias("passengers"), F.max("event_time").alias("event_time")
    )
    so_far = Window.partitionBy("locator").orderBy("envelope").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    dated = given.withColumn("time", F.max("event_time").over(so_far)).where("has_flight")
    order = Window.partitionBy(*key).orderBy("envelope")
    changed = F.when(F.row_number().over(order) == 1, 1).otherwise((~F.col("status").eqNullSafe(F.lag("status").over(order))).cast("int"))
    runs = dated.withColumn("changed", changed).withColumn("run", F.sum("changed").over(order))
    periods = runs.groupBy(*key, "run").agg(
        F.min("envelope").alias("from_envelope"), F.max("status").alias("status"), F.max("passengers").alias("passengers"), F.min_by("time", "envelope").alias("valid_from")
    )
    following = Window.partitionBy(*key).orderBy("run")
    return periods.select(
        F.col("locator").alias("record_locator"),
        *FLIGHT_KEY,
        "from_envelope",
        "status",
        F.col("passengers").cast("int").alias("passengers"),
        "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"),
        F.lead("run").over(following).isNull().alias("is_current"),
    )


def held_at(moment: Column) -> Column:
    """Whether a period holds at ``moment``; the last one has no end."""
    no_end = F.col("is_current")
    return F.coalesce((F.col("valid_from") <= moment) & (no_end | (moment < F.col("valid_to")) | F.col("valid_to").isNull()), F.lit(False))


def booking_curve(history: DataFrame, first: Column, last: Column, days_before: tuple[int, ...] = CURVE_DAYS) -> DataFrame:
    """Confirmed passengers per destination at each of ``days_before`` departure, and as a share of those at departure.

    Only flights that left between ``first`` (plus the longest of ``days_before``) and ``last`` count, so that every curve is complete.
    """
    departure = parse_record_time(F.col("departure"))

    def earlier(days: int) -> Column:
        return departure - F.expr(f"INTERVAL {days * 24} HOURS")

    complete = history.where(F.col("status") == CONFIRMED).where((departure <= last) & (earlier(max(days_before)) >= first))
    # One sum per moment, so that no row is copied for each.
    sums = {days: F.sum(F.when(held_at(earlier(days)), F.col("passengers")).otherwise(0)).cast("long") for days in {*days_before, 0}}
    per_destination = complete.groupBy("destination").agg(*[total.alias(f"at_{days}") for days, total in sums.items()])
    moments = F.array(*[F.struct(F.lit(days).alias("days_before"), F.col(f"at_{days}").alias("passengers")) for days in days_before])
    share = F.col("passengers") / F.when(F.col("at_0") > 0, F.col("at_0"))
    return per_destination.select("destination", "at_0", F.inline(moments)).select("destination", "days_before", "passengers", share.alias("share_of_final"))


def airport_positions(airports: DataFrame) -> DataFrame:
    """``iata``, ``latitude`` and ``longitude`` in degrees; of rows with one code the smallest ``airport_id`` counts, invalid positions are null."""
    single = airports.where(F.col("iata").isNotNull()).groupBy("iata").agg(F.min_by(F.struct("latitude", "longitude"), "airport_id").alias("at"))
    latitude, longitude = parse_number(F.col("at.latitude")), parse_number(F.col("at.longitude"))
    valid = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return single.select("iata", F.when(valid, latitude).alias("latitude"), F.when(valid, longitude).alias("longitude"))


def great_circle_km(from_latitude: Column, from_longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Distance of two positions in degrees on a sphere the size of the Earth."""
    a, b = F.radians(from_latitude), F.radians(to_latitude)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(to_longitude - from_longitude) / 2), 2)
    # Rounding can take opposite points over 1; least() alone would turn a missing position into 1.
    return F.when(half.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half))))


def monthly_traffic(history: DataFrame, airports: DataFrame) -> DataFrame:
    """Confirmed passengers, passenger-kilometres and mean trip length per carrier and month of departure."""
    current = history.where(F.col("is_current") & (F.col("status") == CONFIRMED))
    month = F.date_format(parse_record_time(F.col("departure")), "yyyy-MM")
    # Routes are few: distances are looked up for their totals and not for every flight.
    routes = current.groupBy(normalise_code(F.col("operating_airline")).alias("carrier"), month.alias("month"), "origin", "destination").agg(F.sum("passengers").alias("passengers"))
    positions = airport_positions(airports)
    ends = [positions.select(*[F.col(c).alias(f"{side}_{c}") for c in positions.columns]) for side in ("from", "to")]
    placed = routes.join(ends[0], F.col("origin") == F.col("from_iata"), "left").join(ends[1], F.col("destination") == F.col("to_iata"), "left")
    km = great_circle_km(*[F.col(c) for c in ("from_latitude", "from_longitude", "to_latitude", "to_longitude")])
    located = F.coalesce(F.sum(F.when(F.col("km").isNotNull(), F.col("passengers"))), F.lit(0))
    totals = placed.withColumn("km", km).groupBy("carrier", "month").agg(
        F.sum("passengers").cast("long").alias("passengers"),
        located.cast("long").alias("located_passengers"),
        F.coalesce(F.sum(F.col("passengers") * F.col("km")), F.lit(0.0)).alias("passenger_km"),
    )
    return totals.withColumn("avg_km", F.col("passenger_km") / F.when(F.col("located_passengers") > 0, F.col("located_passengers")))
