"""Weekly passenger demand per destination and its forecast for the weeks after the data ends.

Demand is the number of distinct passengers with a confirmed booking made in
a week (by envelope time) for a destination, from landed envelopes and feed
lines together. The forecast for each destination is its mean weekly demand
over the last weeks, carried forward. The last weeks before the end are held
out once to report the error against repeating the last observed week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.operators.filters import CONFIRMED
from aeroframe.operators.flatten import flatten_bookings
from aeroframe.session import checkpointed

# Weeks of history the level is taken over (two months), and weeks forecast.
FIT_WEEKS = 8
HORIZON_WEEKS = 4


def weekly_demand(envelopes: DataFrame) -> DataFrame:
    """Distinct confirmed passengers per destination and booking week (weeks start on Monday)."""
    flat = flatten_bookings(
        envelopes, columns=["timestamp", "passenger_uci", "product_booking_status", "product_destination_airport"]
    ).where(F.col("product_booking_status") == CONFIRMED)
    rows = flat.select(
        F.col("product_destination_airport").alias("destination"),
        F.date_trunc("week", F.col("timestamp")).cast("date").alias("week_start"),
        F.col("passenger_uci").alias("uci"),
    )
    return (
        rows.where(F.col("destination").isNotNull() & F.col("week_start").isNotNull())
        .groupBy("destination", "week_start")
        .agg(F.count_distinct("uci").alias("passengers"))
    )


def forecast_from(history: DataFrame, fit_end, last_week, fit_weeks: int = FIT_WEEKS, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Forecast rows ``destination``, ``week_start``, ``forecast_passengers`` for the weeks after ``last_week``.

    Every destination of ``history`` is forecast. The level is its mean weekly
    demand over the ``fit_weeks`` weeks up to ``fit_end``, weeks without
    bookings counting as zero.
    """
    t = F.datediff(F.col("week_start"), F.lit(fit_end)) / 7
    recent = F.when((t > -fit_weeks) & (t <= 0), F.col("passengers")).otherwise(0)
    levels = history.groupBy("destination").agg((F.sum(recent) / float(fit_weeks)).alias("level"))
    ahead = levels.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select(
        "destination",
        F.date_add(F.lit(last_week), F.col("h") * 7).alias("week_start"),
        F.col("level").alias("forecast_passengers"),
    )


def demand_forecast(envelopes: DataFrame, fit_weeks: int = FIT_WEEKS, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Forecast weekly distinct passengers of every destination for the weeks after the data."""
    weekly = checkpointed(weekly_demand(envelopes))
    last_week = weekly.agg(F.max("week_start")).scalar()
    # The last week may be incomplete; the fit ends one week before it.
    return forecast_from(weekly, F.date_sub(last_week, 7), last_week, fit_weeks, horizon)


def backtest(envelopes: DataFrame, fit_weeks: int = FIT_WEEKS, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """One row: mean absolute error of the forecast and of repeating the last week, on held-out weeks.

    Every destination counts in every held-out week, also one first booked
    then: a missing forecast, last week or demand is zero.
    """
    weekly = checkpointed(weekly_demand(envelopes))
    last_week = weekly.agg(F.max("week_start")).scalar()
    cut = F.date_sub(last_week, 7 * (horizon + 1))
    train = weekly.where(F.col("week_start") <= cut)
    actual = weekly.where((F.col("week_start") > cut) & (F.col("week_start") < last_week))
    predicted = forecast_from(train, cut, cut, fit_weeks, horizon)
    naive = train.where(F.col("week_start") == cut).select("destination", F.col("passengers").alias("naive"))
    ahead = weekly.select("destination").distinct().select("destination", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    held_out = ahead.select("destination", F.date_add(cut, F.col("h") * 7).alias("week_start"))
    joined = held_out.join(predicted, ["destination", "week_start"], "left").join(actual, ["destination", "week_start"], "left").join(naive, "destination", "left")
    return joined.fillna(0, ["forecast_passengers", "passengers", "naive"]).agg(
        F.avg(F.abs(F.col("forecast_passengers") - F.col("passengers"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("naive") - F.col("passengers"))).alias("naive_mae"),
    )
