"""Strict parsing of the two time formats of the booking feed.

Envelope times carry milliseconds (``2019-03-01T10:00:00.000Z``); record,
departure and arrival times do not (``2019-03-01T10:00:00Z``). A value parses
only when it has exactly its field's shape: a missing or extra fraction, an
offset such as ``+00:00``, a bare date or a word gives NULL. The trailing ``Z``
is a literal, so values are read as wall-clock times in the session time zone,
which the jobs set to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark datetime patterns of the two formats.
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
RECORD_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Full-text shapes of the two formats. Spark's parser alone would also accept
# a one- or two-digit fraction for SSS, so the shape is checked first.
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
RECORD_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def _strict(text: Column, shape: str, pattern: str) -> Column:
    return F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)))


def parse_event_time(text: Column | str) -> Column:
    """Envelope time text to a timestamp, NULL unless it is exactly ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    text = F.col(text) if isinstance(text, str) else text
    return _strict(text, EVENT_TIME_SHAPE, EVENT_TIME_PATTERN)


def parse_record_time(text: Column | str) -> Column:
    """Record, departure or arrival text to a timestamp, NULL unless exactly ``yyyy-MM-ddTHH:mm:ssZ``."""
    text = F.col(text) if isinstance(text, str) else text
    return _strict(text, RECORD_TIME_SHAPE, RECORD_TIME_PATTERN)
