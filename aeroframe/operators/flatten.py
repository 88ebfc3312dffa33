"""From nested envelopes to the flat booking table.

One flat row is an envelope x one passenger entry x one product entry. A NULL
or empty list, or a NULL travel record, gives no rows; repeated envelopes give
repeated rows. Products are exploded before passengers, so filters on flight
fields run before the passenger fan-out.

``flatten_bookings`` reads each needed leaf of a list as its own array and
explodes by position, so a Parquet scan reads only those leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe import schemas
from aeroframe.functions.ages import parse_age
from aeroframe.functions.times import parse_event_time, parse_record_time

TR = schemas.TRAVEL_RECORD_PATH


def _typed_col(col: Column, kind: str) -> Column:
    """A flat value typed by its kind: event time, record time, age, or text as is."""
    if kind == "event_time":
        return parse_event_time(col)
    if kind == "record_time":
        return parse_record_time(col)
    if kind == "age":
        return parse_age(col)
    return col


def _typed(source: str, kind: str) -> Column:
    return _typed_col(F.col(source), kind)


def _level(source: str) -> str:
    if source == "timestamp" or source.startswith("tr."):
        return "envelope"
    return source.split(".", 1)[0]


def flatten_bookings(
    events: DataFrame,
    keep: list[str] | None = None,
    columns: list[str] | None = None,
    raw_product_fields: dict[str, str] | None = None,
) -> DataFrame:
    """The flat booking table of nested envelopes.

    ``columns`` limits the output to some of the 22 flat columns, and the scan
    to the leaves they come from: each leaf of a list is read as its own array
    (``productsList.flight.originAirport``), one of them is exploded with its
    position, and the others are read at that position. Each value is typed
    at the level it belongs to — envelope times once per envelope, flight
    times once per product entry, the age once per flat row — before the next
    explode multiplies the rows. ``keep`` names extra columns of ``events`` to
    carry into every flat row; ``raw_product_fields`` adds untyped product
    leaves by name and path (such as ``{"departure_text": "flight.departureDate"}``).
    """
    keep = list(keep or [])
    raw = dict(raw_product_fields or {})
    wanted = [name for name in schemas.FLAT_COLUMNS if columns is None or name in columns]
    layout = [(name, src, kind) for name, src, kind in schemas.FLAT_LAYOUT if name in wanted]
    env = [(n, src, kind) for n, src, kind in layout if _level(src) == "envelope"]
    prod = [(n, src.split(".", 1)[1], kind) for n, src, kind in layout if _level(src) == "product"]
    prod += [(n, path, "text") for n, path in raw.items()]
    pax = [(n, src.split(".", 1)[1], kind) for n, src, kind in layout if _level(src) == "passenger"]
    # A list is still exploded when none of its leaves is wanted; one leaf gives its length.
    prod_arrays = [(f"_p_{n}", path) for n, path, _ in prod] or [("_p_entry", "bookingStatus")]
    pax_arrays = [(f"_q_{n}", path) for n, path, _ in pax] or [("_q_entry", "uci")]
    env_names = [n for n, _, _ in env]

    def env_col(src: str) -> str:
        return f"{TR}.{src[3:]}" if src.startswith("tr.") else src

    envelopes = events.select(
        *keep,
        *[_typed(env_col(src), kind).alias(n) for n, src, kind in env],
        *[F.col(f"{TR}.passengersList.{path}").alias(a) for a, path in pax_arrays],
        *[F.col(f"{TR}.productsList.{path}").alias(a) for a, path in prod_arrays],
    )
    pax_names = [a for a, _ in pax_arrays]
    products = envelopes.select(*keep, *env_names, *pax_names, *[a for a, _ in prod_arrays], F.posexplode(prod_arrays[0][0]).alias("_pp", "_p0"))
    typed_products = products.select(
        *keep,
        *env_names,
        *pax_names,
        *[_typed_col(F.get(F.col(f"_p_{n}"), F.col("_pp")), kind).alias(n) for n, _, kind in prod],
    )
    prod_names = [n for n, _, _ in prod]
    flat = typed_products.select(*keep, *env_names, *prod_names, *pax_names, F.posexplode(pax_names[0]).alias("_qp", "_q0"))
    typed = {n: _typed_col(F.get(F.col(f"_q_{n}"), F.col("_qp")), kind).alias(n) for n, _, kind in pax}
    return flat.select(*keep, *[typed.get(n, F.col(n)) for n in wanted], *list(raw))


def explode_leaves(
    events: DataFrame,
    list_path: str | None,
    leaves: dict[str, str | Column],
    carry: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per entry of a list, with only the named leaves.

    ``leaves`` maps output names to paths inside an entry of the list at
    ``list_path`` (or to ready array columns of the same length). ``carry``
    maps output names to row-level columns kept beside each entry. The leaf
    arrays are projected straight off the input, so a Parquet scan reads just
    those leaves; the first is exploded with its position and the others are
    read at that position.
    """
    carry = dict(carry or {})
    names = list(leaves)

    def array_of(leaf: str | Column) -> Column:
        return F.col(f"{list_path}.{leaf}") if isinstance(leaf, str) else leaf

    arrays = events.select(
        *[col.alias(name) for name, col in carry.items()],
        *[array_of(leaf).alias(f"_a_{name}") for name, leaf in leaves.items()],
    )
    rows = arrays.select(*carry, *[f"_a_{n}" for n in names], F.posexplode(f"_a_{names[0]}").alias("_pos", "_first"))
    return rows.select(*carry, *[F.get(F.col(f"_a_{n}"), F.col("_pos")).alias(n) for n in names])
