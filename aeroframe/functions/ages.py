"""Passenger age parsing and classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeroframe.functions.text import strip_space

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent.
NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Valid ages are whole or fractional years within these bounds, inclusive.
MIN_AGE = 0.0
MAX_AGE = 120.0


def parse_number(text: Column | str) -> Column:
    """Decimal number text as a double: surrounding white space ignored, NULL when it is not a number."""
    text = strip_space(F.col(text) if isinstance(text, str) else text)
    return F.when(text.rlike(NUMBER_SHAPE), text.try_cast("double"))


def parse_age(text: Column | str) -> Column:
    """Age text as a double: surrounding white space ignored, NULL when it is not a number."""
    return parse_number(text)


def out_of_range(age: Column | str, low: float = MIN_AGE, high: float = MAX_AGE) -> Column:
    """True when the age is below ``low`` or above ``high``; NULL ages are never out of range."""
    age = F.col(age) if isinstance(age, str) else age
    return F.coalesce((age < low) | (age > high), F.lit(False))


def age_class(text: Column | str) -> Column:
    """Quality class of an age text: missing, not_a_number, negative, over_120 or in_range."""
    raw = F.col(text) if isinstance(text, str) else text
    age = parse_age(raw)
    return (
        F.when(raw.isNull(), "missing")
        .when(age.isNull(), "not_a_number")
        .when(age < MIN_AGE, "negative")
        .when(age > MAX_AGE, "over_120")
        .otherwise("in_range")
    )


# Age bands by whole years; the last band is open-ended.
AGE_BANDS = [(12, "0-11"), (18, "12-17"), (30, "18-29"), (45, "30-44"), (65, "45-64")]
OPEN_BAND = "65+"
UNKNOWN_BAND = "unknown"


def age_band(age: Column | str) -> Column:
    """Band of an age in whole years (a fraction belongs to the band of its floor)."""
    age = F.col(age) if isinstance(age, str) else age
    years = F.floor(age)
    expr = F.when(age.isNull(), F.lit(UNKNOWN_BAND))
    for upper, label in AGE_BANDS:
        expr = expr.when(years < upper, F.lit(label))
    return expr.otherwise(F.lit(OPEN_BAND))
