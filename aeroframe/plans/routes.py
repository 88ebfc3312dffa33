"""Route, carrier, flight and volume jobs over all envelopes (no carrier, origin or date filter)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroframe.operators import routes
from aeroframe.plans import inputs


def _confirmed(spark: SparkSession, folder: str) -> DataFrame:
    return routes.confirmed_flat_rows(inputs.events(spark, folder))


def _flights(spark: SparkSession, folder: str, fields: list[str]) -> DataFrame:
    return routes.flight_rows(inputs.events(spark, folder), fields)


def route_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct passengers, flat rows and mean age per route on confirmed flights of any carrier."""
    return routes.route_passengers(_confirmed(spark, folder))


def top_routes_per_origin(spark: SparkSession, folder: str) -> DataFrame:
    """The five destinations with most distinct confirmed passengers per origin."""
    return routes.top_routes_per_origin(_confirmed(spark, folder))


def carrier_share_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Each operating carrier's share of confirmed flight entries per origin."""
    return routes.carrier_share_by_origin(_flights(spark, folder, ["status", "origin", "operating_airline"]))


def codeshare_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights marketed by one carrier and operated by another, per carrier pair."""
    return routes.codeshare_flights(_flights(spark, folder, ["marketing_airline", "operating_airline"]))


def booking_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Days between booking envelope and departure per destination."""
    return routes.booking_lead_time(_confirmed(spark, folder))


def flight_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled block minutes per route."""
    return routes.flight_duration_stats(_flights(spark, folder, ["origin", "destination", "departure_text", "arrival_text"]))


def passengers_per_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct confirmed passengers per operated flight."""
    return routes.passengers_per_flight(_confirmed(spark, folder))


def booking_class_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Booking-class counts and shares per destination."""
    return routes.booking_class_mix(_confirmed(spark, folder))


def aircraft_type_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Flight entries and records per route and aircraft type."""
    return routes.aircraft_type_usage(_flights(spark, folder, ["origin", "destination", "aircraft_type"]))


def heavy_hitter_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest routes by confirmed flat rows."""
    return routes.heavy_hitter_routes(_confirmed(spark, folder))


def connection_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Connections per airport within bookings."""
    return routes.connection_detection(inputs.events(spark, folder))


def daily_booking_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily envelope, record and flight volumes with a trailing 7-day envelope total."""
    return routes.daily_booking_volume(inputs.events(spark, folder))


def sample_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform 1% sample of landed envelopes."""
    return routes.sample_envelopes(inputs.events(spark, folder))
