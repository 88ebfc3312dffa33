"""Text helpers for codes, ids and null markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around ids, codes and numbers: space, tab, line feed,
# carriage return.
SPACE_CHARS = " \t\n\r"

# Text that stands for a missing value in the airport list.
NULL_MARKER = "\\N"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(_col(text), F.lit(SPACE_CHARS))


def normalise_code(text: Column | str) -> Column:
    """Trim white space and upper-case, so ``' kl'`` and ``KL`` agree; NULL stays NULL."""
    return F.upper(strip_space(text))


def is_missing_text(text: Column | str) -> Column:
    """True for NULL, empty text or the ``\\N`` marker."""
    text = _col(text)
    return text.isNull() | (text == "") | (text == NULL_MARKER)


def envelope_number(text: Column | str) -> Column:
    """The envelope number text as a whole number; NULL when it is not an integer."""
    text = _col(text)
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("bigint"))


def row_digest(*columns: str) -> Column:
    """A digest that two rows share only if all ``columns`` with all their nested fields are equal.

    It stands for long rows where only their equality matters. The JSON text keeps
    nulls, empty texts and list order apart; the second hash reads the bytes
    themselves, as JSON shows broken characters alike.
    """
    return F.concat(F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)), F.unhex(F.lpad(F.hex(F.xxhash64(*columns)), 16, "0")))
