"""How the operators of this package exchange rows with the cluster: shared tables, Arrow batches and shuffles."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from aeroframe.session import job_folder, work_root


# Bytes of one Arrow batch, a little under the four megabytes of text that operators take at once.
BATCH = (1 << 22) - (1 << 17)


def map_batches(df: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` in batches of a few megabytes.

    Spark otherwise counts rows only, and ten thousand long texts fill an
    executor's memory several times over. The limit stays set in the session.
    A worker process serves many tasks, of other operators too, so each task
    gives its memory back when it ends.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH))
    return df.mapInArrow(run, schema)


def release_memory() -> None:
    """Return freed memory of this process to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Later steps then start from files that survive a lost executor, and Spark
    knows their size when it picks a join.
    """
    spark = df.sparkSession
    path = job_folder(work_root(spark), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    """How many partitions a shuffle of this session makes."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
