"""Route, carrier and flight analytics over product entries and flat rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroframe import schemas
from aeroframe.functions.text import normalise_code
from aeroframe.functions.times import parse_event_time, parse_record_time
from aeroframe.operators.filters import CONFIRMED
from aeroframe.operators.flatten import explode_leaves, flatten_bookings
from aeroframe.session import checkpointed

TR = schemas.TRAVEL_RECORD_PATH


# Product leaves of a flight entry, by output name.
FLIGHT_LEAVES = {
    "status": "bookingStatus",
    "booking_class": "bookingClass",
    "aircraft_type": "aircraftType",
    "origin": "flight.originAirport",
    "destination": "flight.destinationAirport",
    "departure_text": "flight.departureDate",
    "arrival_text": "flight.arrivalDate",
    "marketing_airline": "flight.marketingAirline",
    "operating_airline": "flight.operatingAirline",
}


def flight_rows(events: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per product entry: ``locator``, ``has_flight`` and the named fields of ``FLIGHT_LEAVES``.

    Only the leaves of the requested fields (and of the flight struct, for
    ``has_flight``) are read from the scan.
    """
    fields = list(FLIGHT_LEAVES) if fields is None else fields
    present = F.transform(F.col(f"{TR}.productsList.flight"), lambda f: f.isNotNull())
    leaves = {"has_flight": present, **{name: FLIGHT_LEAVES[name] for name in fields}}
    return explode_leaves(events, f"{TR}.productsList", leaves, {"locator": F.col(f"{TR}.recordLocator")})


# Flat columns the route and passenger analytics read.
ROUTE_COLUMNS = [
    "timestamp",
    "passenger_age",
    "passenger_uci",
    "product_booking_status",
    "product_booking_class",
    "product_departure_date",
    "product_origin_airport",
    "product_destination_airport",
    "product_operating_airline",
]


def confirmed_flat_rows(events: DataFrame, status: str = CONFIRMED) -> DataFrame:
    """Flat rows whose booking status equals ``status`` exactly, with ``locator`` and ``departure_text``.

    The status filter applies to product entries, before the passenger fan-out.
    """
    with_locator = events.withColumn("locator", F.col(f"{TR}.recordLocator"))
    flat = flatten_bookings(
        with_locator, keep=["locator"], columns=ROUTE_COLUMNS, raw_product_fields={"departure_text": "flight.departureDate"}
    )
    return flat.where(F.col("product_booking_status") == status)


def route_passengers(flat: DataFrame) -> DataFrame:
    """Per origin and destination: distinct passengers, flat rows and mean age."""
    return flat.groupBy(F.col("product_origin_airport").alias("origin"), F.col("product_destination_airport").alias("destination")).agg(
        F.count_distinct("passenger_uci").alias("passengers"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("passenger_age").alias("avg_age"),
    )


def top_routes_per_origin(flat: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` destinations with most distinct passengers from each origin, ranked.

    The ranking window runs over one row per route, not over passenger rows.
    """
    routes = (
        flat.where(F.col("product_origin_airport").isNotNull() & F.col("product_destination_airport").isNotNull())
        .groupBy(F.col("product_origin_airport").alias("origin"), F.col("product_destination_airport").alias("destination"))
        .agg(F.count_distinct("passenger_uci").alias("passengers"))
    )
    order = Window.partitionBy("origin").orderBy(F.col("passengers").desc(), F.col("destination").asc())
    ranked = routes.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select("origin", "rank", "destination", "passengers")


def _share(df: DataFrame, count_col: str, group_col: str, share_col: str = "share") -> DataFrame:
    # The window runs over aggregated rows: one per group member.
    total = F.sum(count_col).over(Window.partitionBy(group_col))
    return df.withColumn(share_col, F.col(count_col) / total)


def carrier_share_by_origin(flights: DataFrame) -> DataFrame:
    """Each operating carrier's share of confirmed flight entries at every origin."""
    counted = (
        flights.where((F.col("status") == CONFIRMED) & F.col("has_flight"))
        .groupBy("origin", "operating_airline")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    return _share(counted, "flights", "origin")


def codeshare_flights(flights: DataFrame) -> DataFrame:
    """Flight entries sold under one carrier's code and operated by another, per carrier pair."""
    marketing = normalise_code("marketing_airline")
    operating = normalise_code("operating_airline")
    pairs = flights.where(marketing.isNotNull() & operating.isNotNull() & (marketing != operating))
    return pairs.groupBy(marketing.alias("marketing_airline"), operating.alias("operating_airline")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_distinct("locator").alias("records")
    )


def booking_lead_time(flat: DataFrame) -> DataFrame:
    """Days from envelope time to departure per destination, over rows with both times."""
    lead = (F.unix_micros("product_departure_date") - F.unix_micros("timestamp")) / 86_400_000_000.0
    rows = flat.where(F.col("product_departure_date").isNotNull() & F.col("timestamp").isNotNull()).withColumn("lead", lead)
    return rows.groupBy(F.col("product_destination_airport").alias("destination")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("lead").alias("avg_lead_days"),
        F.min("lead").alias("min_lead_days"),
        F.max("lead").alias("max_lead_days"),
        F.count_if(F.col("lead") < 0).alias("negative_leads"),
    )


def flight_duration_stats(flights: DataFrame) -> DataFrame:
    """Scheduled minutes from departure to arrival per route, with negative durations counted."""
    dep = parse_record_time("departure_text")
    arr = parse_record_time("arrival_text")
    minutes = (F.unix_micros(arr) - F.unix_micros(dep)) / 60_000_000.0
    timed = flights.where(F.col("has_flight")).withColumn("minutes", minutes).where(F.col("minutes").isNotNull())
    return timed.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg("minutes").alias("avg_minutes"),
        F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.count_if(F.col("minutes") < 0).alias("negative_durations"),
    )


def _flight_key(flat: DataFrame) -> list[Column]:
    return [
        F.col("product_origin_airport"),
        F.col("product_destination_airport"),
        F.col("departure_text"),
        F.col("product_operating_airline"),
    ]


def passengers_per_flight(flat: DataFrame) -> DataFrame:
    """Distinct confirmed passengers and records per operated flight."""
    key = _flight_key(flat)
    complete = flat.where(key[0].isNotNull() & key[1].isNotNull() & key[2].isNotNull() & key[3].isNotNull())
    return complete.groupBy(
        key[0].alias("origin"), key[1].alias("destination"), key[2].alias("departure"), key[3].alias("operating_airline")
    ).agg(F.count_distinct("passenger_uci").alias("passengers"), F.count_distinct("locator").alias("records"))


def booking_class_mix(flat: DataFrame) -> DataFrame:
    """Flat rows per destination and booking class, and their share of the destination."""
    counted = flat.groupBy(
        F.col("product_destination_airport").alias("destination"), F.col("product_booking_class").alias("booking_class")
    ).agg(F.count(F.lit(1)).alias("rows"))
    return _share(counted, "rows", "destination")


def aircraft_type_usage(flights: DataFrame) -> DataFrame:
    """Flight entries and records per route and aircraft type."""
    return (
        flights.where(F.col("has_flight"))
        .groupBy("origin", "destination", "aircraft_type")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("locator").alias("records"))
    )


def heavy_hitter_routes(flat: DataFrame, n: int = 20, min_share: float = 0.01) -> DataFrame:
    """The busiest routes by flat rows: at most ``n`` routes holding at least ``min_share`` of all rows.

    One pass: rows are counted per route with map-side partial aggregation,
    so each task keeps one counter per route it sees, and the route space is
    bounded by pairs of airport codes. The counts are exact, which meets any
    approximation bound.
    """
    routed = flat.where(F.col("product_origin_airport").isNotNull() & F.col("product_destination_airport").isNotNull())
    counts = routed.groupBy(F.col("product_origin_airport").alias("origin"), F.col("product_destination_airport").alias("destination")).agg(
        F.count(F.lit(1)).alias("est_rows")
    )
    total = counts.agg(F.sum("est_rows")).scalar()
    heavy = counts.where(F.col("est_rows") >= total * min_share)
    return heavy.orderBy(F.col("est_rows").desc(), "origin", "destination").limit(n)


def connection_detection(events: DataFrame, min_minutes: int = 30, max_minutes: int = 24 * 60) -> DataFrame:
    """Connections per airport: adjacent flights of a booking where the second leaves where the first landed.

    Adjacent pairs are formed inside each row from the flight leaves, read as
    arrays and indexed by position; only rows with a connection are
    deduplicated, so identical copies count once.
    """
    flights = F.col(f"{TR}.productsList.flight")
    present = F.transform(flights, lambda f: f.isNotNull())
    origin = F.col(f"{TR}.productsList.flight.originAirport")
    destination = F.col(f"{TR}.productsList.flight.destinationAirport")
    departure = F.col(f"{TR}.productsList.flight.departureDate")
    arrival = F.col(f"{TR}.productsList.flight.arrivalDate")
    n = F.size(flights)
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.struct(
            F.get(destination, i - 1).alias("airport"),
            F.get(origin, i).alias("next_origin"),
            F.get(arrival, i - 1).alias("arrival"),
            F.get(departure, i).alias("departure"),
            F.coalesce(F.get(present, i - 1) & F.get(present, i), F.lit(False)).alias("both"),
        ),
    )

    def gap_minutes(p: Column) -> Column:
        return (F.unix_micros(parse_record_time(p.getField("departure"))) - F.unix_micros(parse_record_time(p.getField("arrival")))) / 60_000_000.0

    def is_connection(p: Column) -> Column:
        same = p.getField("both") & (p.getField("airport") == p.getField("next_origin"))
        return F.coalesce(same & gap_minutes(p).between(min_minutes, max_minutes), F.lit(False))

    with_pairs = events.where(n >= 2).withColumn("_pairs", pairs)
    connecting = with_pairs.where(F.exists("_pairs", is_connection)).dropDuplicates(["timestamp", "event"])
    found = connecting.select(F.col(f"{TR}.recordLocator").alias("locator"), F.explode("_pairs").alias("p")).where(is_connection(F.col("p")))
    return found.groupBy(F.col("p.airport").alias("airport")).agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_distinct("locator").alias("records"),
        F.avg(gap_minutes(F.col("p"))).alias("avg_gap_minutes"),
    )


def daily_booking_volume(events: DataFrame) -> DataFrame:
    """Envelopes, records, flights and confirmed flights per event day, with a trailing 7-day envelope total.

    The trailing total is distributed: each day's count is sent to itself and
    the six following days and summed there, instead of a window over all days.
    """
    products = F.col(f"{TR}.productsList")
    n_products = F.greatest(F.coalesce(F.size(products), F.lit(0)), F.lit(0))
    n_confirmed = F.coalesce(F.size(F.filter(products, lambda p: p.getField("bookingStatus") == CONFIRMED)), F.lit(0))
    daily = events.groupBy(F.to_date(parse_event_time(F.col("timestamp"))).alias("day")).agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_distinct(F.col(f"{TR}.recordLocator")).alias("records"),
        F.sum(n_products).cast("long").alias("flights"),
        F.sum(n_confirmed).cast("long").alias("confirmed_flights"),
    )
    # The daily table is small (one row per day); saving it once lets the
    # trailing sums reuse it instead of reading the envelopes a second time.
    daily = checkpointed(daily)
    spread = daily.where(F.col("day").isNotNull()).select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(6)), lambda k: F.date_add(F.col("day"), k))).alias("day"),
        "envelopes",
    )
    trailing = spread.groupBy("day").agg(F.sum("envelopes").alias("envelopes_7d"))
    return daily.join(trailing, "day", "left").select(
        "day", "envelopes", "records", "flights", "confirmed_flights", F.col("envelopes_7d").cast("long")
    )


def sample_envelopes(events: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each envelope row kept independently with probability ``fraction``."""
    return events.sample(withReplacement=False, fraction=fraction, seed=seed).select(
        "timestamp",
        F.col(f"{TR}.recordLocator").alias("record_locator"),
        F.col(f"{TR}.envelopNumber").alias("envelop_number"),
    )
