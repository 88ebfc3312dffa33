"""Age checks and repair over the flat rows.

The statistics are computed from passenger entries weighted by the number of
product entries of their envelope, which equals aggregating every flat row
without materialising the passenger x product fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from aeroframe.functions.ages import MAX_AGE, MIN_AGE, out_of_range, parse_age


def _age_stats(age: Column, weight: Column) -> list[Column]:
    bad = out_of_range(age)
    usable = age >= MIN_AGE
    ages_used = F.coalesce(F.sum(F.when(usable, weight)), F.lit(0)).cast("long")
    total = F.sum(F.when(usable, age * weight))
    return [
        F.coalesce(F.sum(weight), F.lit(0)).cast("long").alias("flat_rows"),
        F.coalesce(F.sum(F.when(bad, weight)), F.lit(0)).cast("long").alias("out_of_range"),
        ages_used.alias("ages_used"),
        (total / F.when(ages_used > 0, ages_used)).alias("mean_age"),
    ]


def age_stats(events: DataFrame, records: Observation | None = None) -> DataFrame:
    """One row: ``flat_rows``, ``out_of_range``, ``ages_used`` and ``mean_age`` of the flat rows of ``events``.

    Reads only the passenger ages and one product leaf (for the product count).
    ``records`` gets the number of envelopes as ``count``, counted on the way.
    """
    tr = "event.DataElement.travelrecord"
    n_products = F.coalesce(F.size(F.col(f"{tr}.productsList.bookingStatus")), F.lit(0)).cast("long")
    ages = events.select(n_products.alias("n_products"), F.col(f"{tr}.passengersList.age").alias("ages"))
    if records is not None:
        ages = ages.observe(records, F.count(F.lit(1)).alias("count"))
    entries = ages.select("n_products", F.explode("ages").alias("age"))
    # Parse once per entry; the aggregates below use the parsed value several times.
    entries = entries.where(F.col("n_products") > 0).select("n_products", parse_age(F.col("age")).alias("age_value"))
    return entries.agg(*_age_stats(F.col("age_value"), F.col("n_products")))


def validate_ages(stats: DataFrame) -> DataFrame:
    """One row: ``valid`` (no age below 0 or above 120), ``out_of_range`` and ``flat_rows``."""
    return stats.select(
        (F.col("out_of_range") == 0).alias("valid"),
        "out_of_range",
        "flat_rows",
    )


def mean_age(stats: DataFrame) -> DataFrame:
    """One row: ``mean_age`` of the non-negative ages and ``ages_used``, how many there are."""
    return stats.select("mean_age", "ages_used")


def replace_bad_age(age: Column, fill: Column) -> Column:
    """A negative or NULL age becomes ``fill``; other ages stay."""
    return F.when(age.isNull() | (age < MIN_AGE), fill).otherwise(age)


def repair_ages(flat: DataFrame, stats: DataFrame, age_col: str = "passenger_age") -> DataFrame:
    """Replace negative and NULL ages by the mean, only when some age is out of range.

    ``stats`` is the one-row result of :func:`age_stats` over all flat rows. It
    is attached as a scalar subquery, computed once and inlined, so the repair
    stays one lazy plan with no join.
    """
    decision = stats.select(
        F.struct((F.col("out_of_range") > 0).alias("repair"), F.col("mean_age").alias("fill"))
    ).scalar()
    age = F.col(age_col)
    repaired = F.when(decision.getField("repair"), replace_bad_age(age, decision.getField("fill"))).otherwise(age)
    return flat.withColumn(age_col, repaired)


__all__ = [
    "MAX_AGE",
    "MIN_AGE",
    "age_stats",
    "mean_age",
    "repair_ages",
    "replace_bad_age",
    "validate_ages",
]
