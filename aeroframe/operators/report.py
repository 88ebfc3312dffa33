"""The destination report and its variants.

Distinct passengers are counted per group, so they are never summed across
groups: every coarser grain is counted again from the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroframe import schemas
from aeroframe.functions.ages import age_band

REPORT_KEYS = schemas.REPORT_KEYS


def distinct_passengers(uci_col: str = "passenger_uci") -> Column:
    """Exact number of distinct non-NULL passenger ids."""
    return F.count_distinct(F.col(uci_col)).alias("passenger_count")


def average_age(age_col: str = "passenger_age") -> Column:
    """Mean of the non-NULL ages of the rows."""
    return F.avg(F.col(age_col)).alias("avg_age")


def sort_by_passengers(report: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Order by ``passenger_count`` descending, ties by the keys ascending with NULLs last."""
    keys = REPORT_KEYS if keys is None else keys
    return report.orderBy(F.col("passenger_count").desc(), *[F.col(k).asc_nulls_last() for k in keys])


def aggregate_destinations(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct passengers and mean age per destination, country, season and weekday, sorted."""
    keys = REPORT_KEYS if keys is None else keys
    report = rows.groupBy(*keys).agg(distinct_passengers(), average_age())
    return sort_by_passengers(report, keys)


def top_destinations(report: DataFrame, n: int = 20, keys: list[str] | None = None) -> DataFrame:
    """The first ``n`` report rows by passengers, with their rank 1..n."""
    keys = REPORT_KEYS if keys is None else keys
    top = sort_by_passengers(report, keys).limit(n)
    order = [F.col("passenger_count").desc()] + [F.col(k).asc_nulls_last() for k in keys]
    # The window runs over at most n rows, which the limit already gathered.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def report_by_country(rows: DataFrame) -> DataFrame:
    """Distinct passengers and mean age per destination country and season, counted at country grain."""
    return rows.groupBy("country", "season").agg(distinct_passengers(), average_age())


# Level labels of the rolled-up report.
ROLLUP_LEVELS = {0: "destination", 1: "country", 3: "total"}


def report_rollup(rows: DataFrame) -> DataFrame:
    """Per (country, destination), per country and overall, each level counted from the rows.

    ``grouping_id`` tells a subtotal's NULL from a NULL country or
    destination found in the data.
    """
    grouped = rows.rollup(F.col("country"), F.col("product_destination_airport").alias("destination")).agg(
        F.grouping_id().alias("_gid"), distinct_passengers(), average_age()
    )
    level = F.when(F.col("_gid") == 0, ROLLUP_LEVELS[0]).when(F.col("_gid") == 1, ROLLUP_LEVELS[1]).otherwise(ROLLUP_LEVELS[3])
    return grouped.select(level.alias("level"), "country", "destination", "passenger_count", "avg_age")


WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
_NO_DAY = "-"


def weekday_pivot(rows: DataFrame) -> DataFrame:
    """One row per destination: distinct passengers per departure weekday, unknown day and overall.

    Rows are first reduced to (destination, passenger) with the set of their
    weekdays (at most eight labels), so each distinct count is a plain sum and
    no row is copied once per weekday.
    """
    day = F.coalesce(F.col("day_of_week"), F.lit(_NO_DAY))
    per_passenger = rows.groupBy(F.col("product_destination_airport").alias("destination"), F.col("passenger_uci").alias("uci")).agg(
        F.collect_set(day).alias("days")
    )
    known = F.col("uci").isNotNull()

    def on(label: str) -> Column:
        return F.count_if(known & F.array_contains("days", label)).alias(label.lower() if label != _NO_DAY else "unknown_day")

    return per_passenger.groupBy("destination").agg(
        *[on(d) for d in WEEKDAYS], on(_NO_DAY), F.count_if(known).alias("all_days")
    )


def monthly_destination_trend(rows: DataFrame) -> DataFrame:
    """Distinct passengers per destination and departure month, with the change from its previous month."""
    month = F.date_format(F.col("product_departure_date"), "yyyy-MM")
    monthly = rows.groupBy(F.col("product_destination_airport").alias("destination"), month.alias("month")).agg(
        F.count_distinct("passenger_uci").alias("passengers")
    )
    # One row per destination and month: a destination's window holds its months only.
    order = Window.partitionBy("destination", F.col("month").isNull()).orderBy("month")
    change = F.when(F.col("month").isNotNull(), F.col("passengers") - F.lag("passengers").over(order))
    return monthly.withColumn("change", change)


def age_band_distribution(rows: DataFrame) -> DataFrame:
    """Distinct passengers per destination and age band of the repaired age."""
    return rows.groupBy(F.col("product_destination_airport").alias("destination"), age_band("passenger_age").alias("age_band")).agg(
        F.count_distinct("passenger_uci").alias("passengers")
    )


def daily_destination_report(rows: DataFrame) -> DataFrame:
    """The destination report with the UTC event date as an extra key."""
    keys = ["event_day", *REPORT_KEYS]
    return rows.withColumn("event_day", F.to_date("timestamp")).groupBy(*keys).agg(distinct_passengers(), average_age())


# Relative standard deviation of the distinct-count sketch: four deviations
# stay within the 5% error the approximate report allows.
APPROX_RSD = 0.0125


def approx_distinct_passengers(rows: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct passengers per destination from a HyperLogLog++ sketch."""
    return rows.groupBy(F.col("product_destination_airport").alias("destination")).agg(
        F.approx_count_distinct("passenger_uci", rsd).alias("approx_passengers")
    )


# Rank accuracy of the quantile sketch: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_age_quantiles(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per destination: number of ages, and approximate median and 90th percentile age."""
    quantiles = F.percentile_approx("passenger_age", [0.5, 0.9], accuracy)
    return (
        rows.groupBy(F.col("product_destination_airport").alias("destination"))
        .agg(F.count("passenger_age").alias("rows"), quantiles.alias("q"))
        .where(F.col("rows") > 0)
        .select("destination", "rows", F.col("q")[0].alias("median_age"), F.col("q")[1].alias("p90_age"))
    )
