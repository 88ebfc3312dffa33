"""The destination report kept current while landing lines stream in.

The report is not additive: passengers are counted distinct and the age
repair depends on every line seen. Each micro-batch therefore stores three
mergeable partials in batch partitions:

* per report group: sums and counts of non-negative, negative and missing ages,
* the distinct (group, passenger) pairs of the batch,
* global age statistics over all flat rows of the batch (before any filter).

Lines are read once; later batches only merge these small partials, which are
folded together from time to time. After every batch the report is published as
a new version of a table: passengers are counted over all pairs, and the mean
age per group comes from its sums, with the repair decided by the global
statistics.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe import schemas
from aeroframe.functions.ages import out_of_range
from aeroframe.operators.enrich import enrich_departures
from aeroframe.operators.filters import confirmed_departures
from aeroframe.operators.flatten import flatten_bookings
from aeroframe.operators.report import sort_by_passengers
from aeroframe.plans.destination_report import REPORT_COLUMNS
from aeroframe.sources.lines import feed_envelopes
from aeroframe.sources.versions import BatchStore, VersionedTable
from aeroframe.streaming.common import feed_stream, run_to_end, start_batches

KEYS = schemas.REPORT_KEYS

_KEY_FIELDS = [T.StructField(k, T.StringType()) for k in KEYS]
GROUP_SCHEMA = T.StructType(
    _KEY_FIELDS
    + [
        T.StructField("sum_nonneg", T.DoubleType()),
        T.StructField("n_nonneg", T.LongType()),
        T.StructField("sum_neg", T.DoubleType()),
        T.StructField("n_neg", T.LongType()),
        T.StructField("n_null", T.LongType()),
    ]
)
PAIR_SCHEMA = T.StructType(_KEY_FIELDS + [T.StructField("passenger_uci", T.StringType())])
GLOBAL_SCHEMA = T.StructType(
    [
        T.StructField("out_of_range", T.LongType()),
        T.StructField("sum_nonneg", T.DoubleType()),
        T.StructField("n_nonneg", T.LongType()),
    ]
)


def _summed(keys: list[str]):
    """Fold rows with the same keys by adding up all other columns."""
    return lambda df: df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in df.columns if c not in keys])


class ReportState:
    """The stored partials under ``root`` and the report published from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.groups = BatchStore(spark, os.path.join(root, "groups"), GROUP_SCHEMA, _summed(KEYS))
        self.pairs = BatchStore(spark, os.path.join(root, "pairs"), PAIR_SCHEMA, lambda df: df.distinct())
        self.totals = BatchStore(spark, os.path.join(root, "global"), GLOBAL_SCHEMA, _summed([]))
        self.published = VersionedTable(spark, os.path.join(root, "report"))

    def report(self) -> DataFrame:
        """The report over all stored batches."""
        counts = self.pairs.read().distinct().groupBy(*KEYS).agg(F.count(F.lit(1)).alias("passenger_count"))
        return combine(self.groups.read(), counts, self.totals.read())


def batch_partials(envelopes: DataFrame, airports: DataFrame, start: str, end: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three partials of one batch of envelopes."""
    flat = flatten_bookings(envelopes, columns=REPORT_COLUMNS)
    age = F.col("passenger_age")
    global_part = flat.agg(
        F.count_if(out_of_range(age)).alias("out_of_range"),
        F.sum(F.when(age >= 0, age)).alias("sum_nonneg"),
        F.count_if(age >= 0).alias("n_nonneg"),
    )
    rows = enrich_departures(confirmed_departures(flat, start, end), airports)
    groups = rows.groupBy(*KEYS).agg(
        F.sum(F.when(age >= 0, age)).alias("sum_nonneg"),
        F.count_if(age >= 0).alias("n_nonneg"),
        F.sum(F.when(age < 0, age)).alias("sum_neg"),
        F.count_if(age < 0).alias("n_neg"),
        F.count_if(age.isNull()).alias("n_null"),
    )
    pairs = rows.where(F.col("passenger_uci").isNotNull()).select(*KEYS, "passenger_uci").distinct()
    return groups, pairs, global_part


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def combine(groups: DataFrame, counts: DataFrame, global_part: DataFrame) -> DataFrame:
    """The report from accumulated group sums, per-group distinct counts and global age statistics."""
    totals = global_part.agg(
        F.struct(
            (F.coalesce(F.sum("out_of_range"), F.lit(0)) > 0).alias("repair"),
            (F.sum("sum_nonneg") / F.when(F.sum("n_nonneg") > 0, F.sum("n_nonneg"))).alias("fill"),
        )
    ).scalar()
    summed = groups.groupBy(*KEYS).agg(
        F.sum("sum_nonneg").alias("sum_nonneg"),
        F.sum("n_nonneg").alias("n_nonneg"),
        F.sum("sum_neg").alias("sum_neg"),
        F.sum("n_neg").alias("n_neg"),
        F.sum("n_null").alias("n_null"),
    )
    fill = totals.getField("fill")
    repaired_n = _zero("n_nonneg") + _zero("n_neg") + _zero("n_null")
    repaired = F.when(
        fill.isNotNull(), (_zero("sum_nonneg") + fill * (_zero("n_neg") + _zero("n_null"))) / repaired_n
    ).otherwise(F.col("sum_nonneg") / F.when(_zero("n_nonneg") > 0, F.col("n_nonneg")))
    plain_n = _zero("n_nonneg") + _zero("n_neg")
    plain = (_zero("sum_nonneg") + _zero("sum_neg")) / F.when(plain_n > 0, plain_n)
    avg_age = F.when(totals.getField("repair"), repaired).otherwise(plain)
    null_safe = [summed[k].eqNullSafe(counts[k]) for k in KEYS]
    cond = null_safe[0]
    for c in null_safe[1:]:
        cond = cond & c
    joined = summed.join(counts, cond, "left")
    report = joined.select(
        *[summed[k] for k in KEYS],
        F.coalesce(counts["passenger_count"], F.lit(0)).alias("passenger_count"),
        avg_age.alias("avg_age"),
    )
    return sort_by_passengers(report)


def handle_batch(lines: DataFrame, batch_id: int, airports: DataFrame, state: ReportState, start: str, end: str) -> None:
    """Store one batch's partials and publish the report that includes them."""
    envelopes = feed_envelopes(lines).persist()
    try:
        groups, pairs, global_part = batch_partials(envelopes, airports, start, end)
        state.groups.add(groups, batch_id)
        state.pairs.add(pairs, batch_id)
        state.totals.add(global_part, batch_id)
    finally:
        envelopes.unpersist()
    state.published.replace(state.report())


def published_report(spark: SparkSession, root: str) -> DataFrame:
    """The report as of the last completed batch, for any reader, also while the stream runs."""
    return sort_by_passengers(ReportState(spark, root).published.read())


def start(
    spark: SparkSession,
    feed_path: str,
    airports: DataFrame,
    root: str,
    checkpoint: str,
    start_day: str,
    end_day: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the report stream; its state and the published report live under ``root``."""
    state = ReportState(spark, root)
    stream = feed_stream(spark, feed_path, max_files_per_trigger)
    return start_batches(
        stream,
        lambda df, batch_id: handle_batch(df, batch_id, airports, state, start_day, end_day),
        checkpoint,
        available_now,
    )


def run(spark: SparkSession, feed_path: str, airports: DataFrame, root: str, checkpoint: str, start_day: str, end_day: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed line and return the published report."""
    run_to_end(start(spark, feed_path, airports, root, checkpoint, start_day, end_day, True, max_files_per_trigger))
    return published_report(spark, root)
