"""Approximate and sampled jobs stay within their stated error bounds of the exact answers."""

import math
import os

from pyspark.sql import functions as F

from aeroframe.plans import inputs, report_variants, routes
from aeroframe.plans.destination_report import enrich_departures_table


def _folder(root):
    return os.path.join(root, "sf0.01")


def test_approx_distinct_passengers_within_bound(spark, small_folder):
    rows = enrich_departures_table(spark, small_folder)
    exact = {
        r.destination: r.n
        for r in rows.groupBy(F.col("product_destination_airport").alias("destination"))
        .agg(F.count_distinct("passenger_uci").alias("n"))
        .collect()
    }
    got = {r.destination: r.approx_passengers for r in report_variants.approx_distinct_passengers(spark, small_folder).collect()}
    assert set(got) == set(exact)
    for dest, n in exact.items():
        bound = 3 if n < 60 else 0.05 * n
        assert abs(got[dest] - n) <= bound, (dest, n, got[dest])


def test_approx_quantiles_are_ranked_values(spark, small_folder):
    rows = enrich_departures_table(spark, small_folder)
    ages = {}
    for r in rows.select("product_destination_airport", "passenger_age").collect():
        if r.passenger_age is not None:
            ages.setdefault(r.product_destination_airport, []).append(r.passenger_age)
    got = report_variants.approx_age_quantiles(spark, small_folder).collect()
    assert {r.destination for r in got} == set(ages)
    for r in got:
        values = sorted(ages[r.destination])
        n = len(values)
        assert r.rows == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, r.median_age), (0.9, r.p90_age)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_sample_size_within_four_deviations(spark, small_folder):
    n = inputs.events(spark, small_folder).count()
    k = routes.sample_envelopes(spark, small_folder).count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_heavy_hitters_list_every_big_route(spark, small_folder):
    flat = routes._confirmed(spark, small_folder).where(
        F.col("product_origin_airport").isNotNull() & F.col("product_destination_airport").isNotNull()
    )
    counts = {(r.o, r.d): r.n for r in flat.groupBy(F.col("product_origin_airport").alias("o"), F.col("product_destination_airport").alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {(r.origin, r.destination): r.est_rows for r in routes.heavy_hitter_routes(spark, small_folder).collect()}
    assert len(got) <= 20
    for route, n in counts.items():
        if n > 0.02 * total:
            assert route in got
    for route, est in got.items():
        assert abs(est - counts[route]) <= 0.001 * total
        assert counts[route] >= 0.01 * total
