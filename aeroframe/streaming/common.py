"""Shared pieces of the feed streams: the source, idempotent batch outputs and running to the end.

Every stream reads landing files with an explicit schema and keeps its
progress in a checkpoint under the session's checkpoint folder. Outputs are
written per micro-batch into a ``batch_id`` partition with dynamic partition
overwrite, so a batch replayed after a restart replaces its own rows instead
of adding them twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeroframe import schemas
from aeroframe.operators.upsert import read_if_exists


def feed_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a stream.

    ``feed_path`` is a folder of Parquet files or one file, on any file system
    that Spark reads. A stream takes a single file only as a glob, so the last
    character of the path is written as one.
    """
    reader = spark.readStream.schema(schemas.BOOKING_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    feed_path = feed_path.rstrip("/")
    return reader.parquet(f"{feed_path[:-1]}[{feed_path[-1]}]")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into the ``batch_id`` partition of ``path``, replacing that partition."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batch rows written to ``path`` so far (empty when none), without the batch column."""
    stored = read_if_exists(spark, path, schema)
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.drop("batch_id")


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query; ``available_now`` processes what has landed, then stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed every landed file."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
