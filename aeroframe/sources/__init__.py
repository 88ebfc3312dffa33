"""Readers and writers of bookings, landing lines and the airport list."""

from aeroframe.sources.files import read_airports_csv, read_bookings_json, write_report_csv, write_table
from aeroframe.sources.lines import feed_envelopes, is_json_object, parse_lines
from aeroframe.sources.tables import read_airports, read_booking_events, read_booking_feed, table_path

__all__ = [
    "feed_envelopes",
    "is_json_object",
    "parse_lines",
    "read_airports",
    "read_airports_csv",
    "read_booking_events",
    "read_booking_feed",
    "read_bookings_json",
    "table_path",
    "write_report_csv",
    "write_table",
]
