"""Destinations that the same passengers visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe import schemas
from aeroframe.functions.text import normalise_code
from aeroframe.operators.double_bookings import known_uci
from aeroframe.operators.filters import CONFIRMED
from aeroframe.session import checkpointed

TR = schemas.TRAVEL_RECORD_PATH


def _airport(code: Column) -> Column:
    code = normalise_code(code)
    return F.when(code != "", code)


def visited_destinations(events: DataFrame) -> DataFrame:
    """Every set of ``destinations`` that passengers visit, sorted, and how many ``passengers`` have exactly that set.

    A flight back to where a booking starts is no visit.
    """
    flights = f"{TR}.productsList"
    home = _airport(F.get(F.col(f"{flights}.flight.originAirport"), F.lit(0)))
    reached = F.zip_with(f"{flights}.bookingStatus", f"{flights}.flight.destinationAirport", lambda status, to: F.when(normalise_code(status) == CONFIRMED, _airport(to)))
    trips = events.select(F.array_distinct(F.transform(f"{TR}.passengersList.uci", known_uci)).alias("ucis"), home.alias("home"), F.array_distinct(reached).alias("reached"))
    visits = trips.select("home", "reached", F.explode("ucis").alias("uci")).where("uci IS NOT NULL").select("uci", "home", F.explode("reached").alias("destination"))
    away = visits.where(F.col("destination").isNotNull() & ~F.col("destination").eqNullSafe(F.col("home")))
    # A set has no more entries than there are airports.
    sets = away.groupBy("uci").agg(F.array_sort(F.collect_set("destination")).alias("destinations"))
    return sets.groupBy("destinations").agg(F.count(F.lit(1)).alias("passengers"))


def destination_affinity(events: DataFrame) -> DataFrame:
    """Pairs of destinations with common visitors, and how much more often they go together than by chance (``lift``).

    Passengers with the same destinations are counted first, so pairs are made once
    per different set and summed before they are shuffled.
    """
    sets = checkpointed(visited_destinations(events))
    single = sets.select(F.explode("destinations").alias("destination"), "passengers").groupBy("destination").agg(F.sum("passengers").alias("passengers"))
    starts = sets.where(F.size("destinations") > 1).select("passengers", "destinations", F.posexplode("destinations").alias("at", "destination_a"))
    later = F.slice("destinations", F.col("at") + 2, F.size("destinations"))
    pairs = starts.select("destination_a", F.explode(later).alias("destination_b"), "passengers").groupBy("destination_a", "destination_b").agg(F.sum("passengers").alias("passengers"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("destination").alias(f"destination_{side}"), F.col("passengers").alias(f"passengers_{side}")), f"destination_{side}")
    everyone = sets.agg(F.sum("passengers")).scalar()
    lift = F.col("passengers") * everyone / (F.col("passengers_a").cast("double") * F.col("passengers_b"))
    return pairs.select("destination_a", "destination_b", "passengers", "passengers_a", "passengers_b", lift.alias("lift"))
