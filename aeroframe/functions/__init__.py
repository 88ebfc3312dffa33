"""Column expressions: parsing times, ages and codes, and calendar labels.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation; none of them calls back into Python.
"""

from aeroframe.functions.ages import age_band, age_class, parse_age
from aeroframe.functions.calendar import departure_season, departure_weekday, season_of_month
from aeroframe.functions.text import envelope_number, is_missing_text, normalise_code, strip_space
from aeroframe.functions.times import (
    EVENT_TIME_PATTERN,
    RECORD_TIME_PATTERN,
    parse_event_time,
    parse_record_time,
)

__all__ = [
    "EVENT_TIME_PATTERN",
    "RECORD_TIME_PATTERN",
    "age_band",
    "age_class",
    "departure_season",
    "departure_weekday",
    "envelope_number",
    "is_missing_text",
    "normalise_code",
    "parse_age",
    "parse_event_time",
    "parse_record_time",
    "season_of_month",
    "strip_space",
]
