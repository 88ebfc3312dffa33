"""Cancelled seats that are not lost, because the passenger books the same route again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.operators.double_bookings import known_uci
from aeroframe.operators.filters import CONFIRMED
from aeroframe.operators.state import FLIGHT_KEY

CANCELLED = "CANCELLED"
# Another booking counts this many days before or after the cancellation.
WINDOW_DAYS = 30
DAY_MICROS = 24 * 3600 * 1_000_000


def flight_outcomes(history: DataFrame) -> DataFrame:
    """One row per flight of a record: its current ``status``, since when (``changed``) and when it was first ``confirmed``."""
    is_confirmed = F.col("status") == CONFIRMED
    return history.groupBy("record_locator", *FLIGHT_KEY).agg(
        F.max(F.when(F.col("is_current"), F.struct("status", F.unix_micros("valid_from").alias("changed")))).alias("now"),
        F.count_if(is_confirmed).alias("confirmed_periods"),
        F.min_by(F.struct(F.unix_micros("valid_from").alias("time")), F.when(is_confirmed, F.col("from_envelope"))).alias("first_confirmed"),
    ).select("record_locator", *FLIGHT_KEY, "now.status", "now.changed", F.col("first_confirmed.time").alias("confirmed"), (F.col("confirmed_periods") > 0).alias("was_confirmed"))


def cancellation_recapture(history: DataFrame, envelopes: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per destination: seats cancelled after they were confirmed, and how many the same passenger booked again.

    ``history`` is the status history of ``envelopes``. A seat is a flight with
    a passenger id of its record. A cancelled seat is recaptured if the id holds a
    confirmed seat on the same route that was first confirmed within
    ``window_days`` before or after the cancellation.

    Time is cut into slots a little longer than the window. Per slot, only the
    first and last confirmation in it and its neighbours matter, so cancelled seats
    look up one grouped row each and never meet all seats of a passenger.
    """
    outcomes = flight_outcomes(history)
    people = envelopes.select("locator", F.explode(F.array_distinct(F.transform("tr.passengersList.uci", known_uci))).alias("uci"))
    people = people.where("uci IS NOT NULL").distinct()
    relevant = outcomes.where(F.col("was_confirmed") & F.col("status").isin(CONFIRMED, CANCELLED))
    seats = relevant.join(people, relevant["record_locator"] == people["locator"])

    window = window_days * DAY_MICROS
    width = window + 1
    route = ["uci", "origin", "destination", "slot"]
    held = seats.where((F.col("status") == CONFIRMED) & F.col("confirmed").isNotNull()).withColumn("own", F.floor(F.col("confirmed") / F.lit(width)))
    slots = held.groupBy("uci", "origin", "destination", "own").agg(F.min("confirmed").alias("first"), F.max("confirmed").alias("last"))
    near = slots.select("*", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("step")).withColumn("slot", F.col("own") + F.col("step")).groupBy(*route).agg(
        # Two moments of one slot are never further apart than the window.
        F.max(F.col("step") == 0).alias("same"), F.max(F.when(F.col("step") == 1, F.col("last"))).alias("before"), F.min(F.when(F.col("step") == -1, F.col("first"))).alias("after")
    )
    cancelled = seats.where(F.col("status") == CANCELLED).withColumn("slot", F.floor(F.col("changed") / F.lit(width)))
    again = F.col("same") | (F.col("changed") - F.col("before") <= window) | (F.col("after") - F.col("changed") <= window)
    counted = cancelled.join(near, route, "left").groupBy("destination").agg(F.count(F.lit(1)).alias("cancelled_seats"), F.count_if(again).alias("recaptured"))
    return counted.withColumn("recapture_rate", F.col("recaptured") / F.col("cancelled_seats"))
