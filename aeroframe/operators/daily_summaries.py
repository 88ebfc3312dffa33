"""Daily summaries of the report's rows that merge into the figures of any range of days.

A summary row covers one event day and destination. Counts and sums add up;
distinct passengers and ages are kept as sketches, which merge without
counting anybody twice. Summaries are stored by load, a named set of envelopes,
so new or late bookings add rows of their own and no stored day is summarised again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.ages import MIN_AGE

# HyperLogLog with 2**14 registers errs by 0.8% in one of three cases, and by six times that practically never.
PASSENGER_REGISTERS = 14
# The ranks of a KLL sketch of this size are off by about 0.4% of all values.
AGE_SKETCH_SIZE = 800
# Steps at which the ages of a merged sketch are read.
STEPS = 1000


def summarise_days(rows: DataFrame) -> DataFrame:
    """Per event day and destination: rows, passengers and ages of flat ``rows`` that have an event time.

    Rows exactly at midnight (``at_midnight``) are apart, because a range ends with the midnight of its last day.
    Ages are as received: those that a repair would replace are counted as ``missing``.
    """
    age = F.col("passenger_age")
    good = F.when(age >= MIN_AGE, age)
    day = F.to_date("timestamp")
    return rows.groupBy(
        day.alias("event_day"), (F.col("timestamp") == day.cast("timestamp")).alias("at_midnight"), F.col("product_destination_airport").alias("destination")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("passenger_uci", PASSENGER_REGISTERS).alias("passengers"),
        F.count(good).alias("ages"),
        F.sum(good).alias("age_sum"),
        F.kll_sketch_agg_double(good, AGE_SKETCH_SIZE).alias("age_sketch"),
    )


def _median(ages: Column, steps: Column, filled: Column, fill: Column) -> Column:
    """The middle one of ``ages`` values and ``filled`` more that all equal ``fill``.

    ``steps`` has the values at even steps from the smallest to the largest.
    """
    middle = F.ceil((ages + filled) / 2)

    def value(number: Column) -> Column:
        return F.get(steps, F.floor(number * STEPS / ages).cast("int"))

    reached = F.size(F.filter(steps, lambda age: age <= fill)) - 1
    below = F.when(ages > 0, F.greatest(F.lit(0), F.ceil(reached * ages / STEPS - 1e-6))).otherwise(0)
    return F.when((filled == 0) | (middle <= below), value(middle)).when(middle <= below + filled, fill).otherwise(value(middle - filled))


def range_report(days: DataFrame, checks: DataFrame, start: str, end: str) -> DataFrame:
    """Rows, distinct passengers, mean and median age per destination between two midnights, both included.

    ``days`` are stored summaries and ``checks`` the age statistics of the same
    loads over all their flat rows. If any age anywhere is out of range, missing and negative ages
    count as the mean of all others, as in the destination report.
    """
    first, last = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    in_range = F.col("event_day").between(first, last) & ((F.col("event_day") < last) | F.col("at_midnight"))
    merged = days.where(in_range).groupBy("destination").agg(
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("passengers")).alias("passengers"),
        F.sum("ages").alias("ages"),
        F.coalesce(F.sum("age_sum"), F.lit(0.0)).alias("age_sum"),
        F.kll_merge_agg_double("age_sketch").alias("sketch"),
    )
    mean = F.sum(F.col("mean_age") * F.col("ages_used")) / F.sum("ages_used")
    fill = checks.where("ages_used > 0").agg(mean).scalar()
    repair = F.coalesce(checks.agg(F.sum("out_of_range") > 0).scalar(), F.lit(False)) & fill.isNotNull()
    steps = F.when(F.col("ages") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit([i / STEPS for i in range(STEPS + 1)])))
    filled = merged.withColumn("steps", steps).withColumn("fill", fill).withColumn("filled", F.when(repair, F.col("rows") - F.col("ages")).otherwise(F.lit(0)))
    ages = F.col("ages") + F.col("filled")
    total = F.col("age_sum") + F.when(F.col("filled") > 0, F.col("filled") * F.col("fill")).otherwise(0.0)
    median = _median(F.col("ages"), F.col("steps"), F.col("filled"), F.col("fill"))
    return filled.select("destination", "rows", "passengers", (total / F.when(ages > 0, ages)).alias("avg_age"), F.when(ages > 0, median).alias("median_age"))
