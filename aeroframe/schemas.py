"""Read schemas and column layouts of the booking data.

Every leaf of a booking envelope is read as text and typed afterwards, so a
producer that writes a number as a quoted string, or a word where a number is
expected, never turns a whole record into a corrupt one.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

PASSENGER = T.StructType(
    [
        T.StructField("age", _S),
        T.StructField("category", _S),
        T.StructField("crid", _S),
        T.StructField("passengerType", _S),
        T.StructField("tattoo", _S),
        T.StructField("uci", _S),
        T.StructField("weight", _S),
    ]
)

FLIGHT = T.StructType(
    [
        T.StructField("arrivalDate", _S),
        T.StructField("departureDate", _S),
        T.StructField("originAirport", _S),
        T.StructField("destinationAirport", _S),
        T.StructField("marketingAirline", _S),
        T.StructField("operatingAirline", _S),
    ]
)

PRODUCT = T.StructType(
    [
        T.StructField("aircraftType", _S),
        T.StructField("bookingClass", _S),
        T.StructField("bookingStatus", _S),
        T.StructField("transportClass", _S),
        T.StructField("type", _S),
        T.StructField("flight", FLIGHT),
    ]
)

TRAVEL_RECORD = T.StructType(
    [
        T.StructField("recordLocator", _S),
        T.StructField("envelopNumber", _S),
        T.StructField("attributeType", _S),
        T.StructField("creationDate", _S),
        T.StructField("passengersList", T.ArrayType(PASSENGER)),
        T.StructField("productsList", T.ArrayType(PRODUCT)),
    ]
)

EVENT = T.StructType(
    [
        T.StructField(
            "DataElement",
            T.StructType([T.StructField("travelrecord", TRAVEL_RECORD)]),
        )
    ]
)

# One booking envelope, as landed in the events table or as one JSON line.
BOOKING_EVENT = T.StructType(
    [T.StructField("timestamp", _S), T.StructField("event", EVENT)]
)

CORRUPT_COLUMN = "_corrupt_record"

# The same envelope layout plus the column that keeps the text of a line the
# JSON reader could not parse.
BOOKING_EVENT_WITH_CORRUPT = T.StructType(
    BOOKING_EVENT.fields + [T.StructField(CORRUPT_COLUMN, _S)]
)

BOOKING_FEED = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", _S),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", _S),
    ]
)

# Column names of the headerless airport list, in file order.
AIRPORT_COLUMNS = [
    "airport_id",
    "name",
    "city",
    "country",
    "iata",
    "icao",
    "latitude",
    "longitude",
    "altitude",
    "timezone",
    "dst",
    "tz_database_time_zone",
    "type",
    "source",
]

AIRPORTS = T.StructType([T.StructField(c, _S) for c in AIRPORT_COLUMNS])

TRAVEL_RECORD_PATH = "event.DataElement.travelrecord"

# The flat booking table: (column, source, kind). The source is a path in the
# travel record ("tr"), the passenger entry ("passenger") or the product entry
# ("product"); kind says how the text is typed.
FLAT_LAYOUT = [
    ("timestamp", "timestamp", "event_time"),
    ("attributeType", "tr.attributeType", "text"),
    ("creationDate", "tr.creationDate", "record_time"),
    ("envelopNumber", "tr.envelopNumber", "text"),
    ("passenger_age", "passenger.age", "age"),
    ("passenger_category", "passenger.category", "text"),
    ("passenger_crid", "passenger.crid", "text"),
    ("passenger_type", "passenger.passengerType", "text"),
    ("passenger_tattoo", "passenger.tattoo", "text"),
    ("passenger_uci", "passenger.uci", "text"),
    ("passenger_weight", "passenger.weight", "text"),
    ("product_aircraft_type", "product.aircraftType", "text"),
    ("product_booking_class", "product.bookingClass", "text"),
    ("product_booking_status", "product.bookingStatus", "text"),
    ("product_arrival_date", "product.flight.arrivalDate", "record_time"),
    ("product_departure_date", "product.flight.departureDate", "record_time"),
    ("product_origin_airport", "product.flight.originAirport", "text"),
    ("product_destination_airport", "product.flight.destinationAirport", "text"),
    ("product_marketing_airline", "product.flight.marketingAirline", "text"),
    ("product_operating_airline", "product.flight.operatingAirline", "text"),
    ("product_transport_class", "product.transportClass", "text"),
    ("product_type", "product.type", "text"),
]

FLAT_COLUMNS = [name for name, _, _ in FLAT_LAYOUT]

# Columns of the enriched rows that the destination report aggregates.
ENRICHED_COLUMNS = [
    "timestamp",
    "product_origin_airport",
    "product_destination_airport",
    "country",
    "passenger_uci",
    "passenger_age",
    "passenger_type",
    "product_departure_date",
    "passenger_category",
    "season",
    "day_of_week",
]

REPORT_KEYS = ["product_destination_airport", "country", "season", "day_of_week"]
