"""Keyed upserts into Parquet state tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from aeroframe.session import checkpointed


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def append_new_lines(spark: SparkSession, lines: DataFrame, path: str, key: str = "line_id") -> int:
    """Append the rows of ``lines`` whose ``key`` the table at ``path`` does not hold yet.

    Rerunning with the same lines appends nothing; nothing stored is removed.
    Returns the number of rows appended.
    """
    stored = read_if_exists(spark, path, lines.schema)
    fresh = lines if stored is None else lines.join(stored.select(key), key, "left_anti")
    fresh = checkpointed(fresh)
    fresh.write.mode("append").parquet(path)
    return fresh.count()


def add_partials(partials: DataFrame, path: str) -> None:
    """Append the rows of ``partials`` that the table at ``path`` does not hold yet.

    For rows that are merged by largest and smallest values when read: adding
    one twice, or part of them before a stop, changes no result. Nothing
    stored is ever rewritten, so a failed write loses nothing.
    """
    stored = read_if_exists(partials.sparkSession, path, partials.schema)
    fresh = partials if stored is None else checkpointed(partials.subtract(stored))
    fresh.write.mode("append").parquet(path)
