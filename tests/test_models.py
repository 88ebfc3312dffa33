"""Learned models meet their held-out quality bars."""

import os

import pytest
from pyspark.sql import functions as F

from aeroframe.models import  forecast
from aeroframe.plans.destination_report import enrich_departures_table
from table_folders import data_dir


@pytest.fixture(scope="module")
def medium_folder():
    return os.path.join(data_dir(), "sf0.01")


def test_backtest_counts_destinations_first_booked_in_held_out_weeks(spark, monkeypatch):
    rows = [("AMS", "2024-01-01", 4), ("AMS", "2024-01-08", 6), ("JFK", "2024-01-08", 10), ("AMS", "2024-01-22", 1)]
    weekly = spark.createDataFrame(rows, "destination string, week_start string, passengers long").withColumn("week_start", F.to_date("week_start"))
    monkeypatch.setattr(forecast, "weekly_demand", lambda envelopes: envelopes)
    # Held out are the weeks of 8 and 15 January: AMS 6 and 0 after 4, JFK 10 and 0 after none.
    row = forecast.backtest(weekly, fit_weeks=1, horizon=2).first()
    assert (row.forecast_mae, row.naive_mae) == (4.0, 4.0)
