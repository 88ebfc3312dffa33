"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["booking_events", "booking_feed", "airports"]


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def as_bag(rows) -> list:
    normed = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(normed, key=repr)


def assert_same(spark_rows, duck_rows) -> None:
    left, right = as_bag(spark_rows), as_bag(duck_rows)
    assert len(left) == len(right), (len(left), len(right))
    mismatches = [(a, b) for a, b in zip(left, right) if a != b]
    assert not mismatches, mismatches[:5]
