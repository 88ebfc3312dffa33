"""Landing lines: one JSON envelope per line of text.

A line is usable when it is a single JSON object; cut-off text, syntax errors,
HTML and top-level values that are not objects (``null``, ``[]``) are corrupt.
Every leaf is read as text, and a JSON number becomes its literal text, so
producers that quote numbers and producers that do not agree.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe import schemas

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser stops after the first JSON value and ignores what follows. Each line is therefore
# parsed as the first entry of a list whose second entry has this key: the list has exactly these two
# entries only if the line is one whole value. The key is new in every process, so no line can hold it.
_END = f"end_{uuid.uuid4().hex}"


def _entries(line: Column, layout: T.StructType) -> Column:
    """The line, read in ``layout``, and the end mark, as a list."""
    entry = T.StructType([*layout.fields, T.StructField(_END, T.StringType())])
    return F.from_json(F.concat(F.lit("["), line, F.lit(f',{{"{_END}":""}}]')), T.ArrayType(entry), JSON_OPTIONS)


def _is_object(entries: Column) -> Column:
    """Whether the first of ``entries`` is an object that fills the line."""
    whole = (F.size(entries) == 2) & F.get(entries, F.lit(0)).isNotNull() & F.get(entries, F.lit(1)).getField(_END).isNotNull()
    return F.coalesce(whole, F.lit(False))


def parse_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse each line, once, into the envelope layout.

    Returns the ``keep`` columns, ``timestamp``, ``event`` and ``is_corrupt``.
    """
    keep = list(keep or [])
    parsed = _entries(_quote_numbers(F.col(line_col)), schemas.BOOKING_EVENT)
    # A generator is a step of its own: the optimizer would otherwise repeat the parse in everything that uses it.
    once = lines.select(*keep, F.inline(F.array(F.struct(parsed.alias("_entries")))))
    envelope = F.get("_entries", F.lit(0))
    return once.select(*keep, *[envelope.getField(c).alias(c) for c in schemas.BOOKING_EVENT.names], (~_is_object(F.col("_entries"))).alias("is_corrupt"))


# How a bare number ends that the parser would rewrite: one with a fraction or an exponent, or a
# negative zero. It also finds a few other values, which only costs time.
_REWRITTEN = r"[.eE-][0-9+-][0-9]*\s*[,\]}]"
# What precedes a bare number since the last one (quoted text is skipped whole), and the number. It
# must be well formed and followed by what follows a value, so no malformed line becomes a valid one.
_NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,\]}])'


def _quote_numbers(line: Column) -> Column:
    """Bare JSON numbers as text, so that ``34.50`` stays ``34.50``."""
    return F.when(line.rlike(_REWRITTEN), F.regexp_replace(line, _NUMBER, '$1"$2"')).otherwise(line)


def is_json_object(line: Column | str) -> Column:
    """True when the text is a single JSON object with nothing after it."""
    line = F.col(line) if isinstance(line, str) else line
    # The list travels through transform, so that it is parsed once and not for each condition.
    return F.element_at(F.transform(F.array(_entries(line, T.StructType())), _is_object), 1)


def feed_envelopes(lines: DataFrame, keep: list[str] | None = None, counts: Observation | None = None) -> DataFrame:
    """The envelopes of the lines that are JSON objects, in the booking_events layout.

    ``counts`` gets the number of lines (``records``) and of corrupt ones (``corrupt``) when the result is computed.
    """
    parsed = parse_lines(lines, keep=keep)
    if counts is not None:
        parsed = parsed.observe(counts, F.count(F.lit(1)).alias("records"), F.count_if("is_corrupt").alias("corrupt"))
    return parsed.where(~F.col("is_corrupt")).drop("is_corrupt")
