"""Approximate statistics stay within their stated error of the exact values."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokestat import jobs
from spokestat.operators import sketches
from tests.conftest import data_root


def exact_interpolated(values, q):
    q = min(max(q, 0.0), 1.0)
    return float(np.quantile(np.sort(np.asarray(values, dtype=float)), q))


def check(values, level, v, err):
    lo, hi = exact_interpolated(values, level - err), exact_interpolated(values, level + err)
    assert lo - 1e-9 <= v <= hi + 1e-9, (level, v, lo, hi)


@pytest.mark.parametrize("n", [1, 2, 7, 500, 3000])
def test_quantiles_small_and_large_groups(spark, n):
    rng = np.random.default_rng(n)
    data = [(int(g), float(x)) for g, x in zip(rng.integers(0, 2, n), rng.lognormal(6, 1, n))]
    df = spark.createDataFrame(data, "g int, v double")
    got = sketches.quantiles(df, ["g"], [("v", [0.25, 0.5, 0.99], ["a", "b", "c"])], count_name="n").collect()
    for r in got:
        vals = [x for g, x in data if g == r.g]
        assert r.n == len(vals)
        for level, v in zip([0.25, 0.5, 0.99], [r.a, r.b, r.c]):
            check(vals, level, v, 0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_sketches_against_exact(spark, folder):
    sf001 = os.path.join(data_root(), folder)
    if not os.path.isdir(sf001):
        pytest.skip("no such table folder")
    stats = jobs.bike_usage_stats(spark, sf001).toPandas()
    th = jobs.approx_usage_thresholds(spark, sf001).first()
    for level, v in [(0.25, th.trips_p25), (0.5, th.trips_p50), (0.75, th.trips_p75)]:
        check(stats.total_trips, level, v, 0.01)
    check(stats.unique_stations, 0.75, th.stations_p75, 0.01)

    econ = jobs.bike_economics(spark, sf001).toPandas()
    for r in jobs.approx_profit_quantiles(spark, sf001).collect():
        vals = econ[econ.category == r.category].profit
        assert r.bikes == len(vals)
        for level, v in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            check(vals, level, v, 0.01)

    rides = jobs.merge_monthly_rides(spark, sf001).withColumn(
        "ym", F.substring(F.col("started_at").cast("string"), 1, 7)).toPandas()
    for r in jobs.approx_ride_length_quantiles(spark, sf001).collect():
        vals = rides[rides.ym == r.year_month].ride_length_seconds
        assert r.rides == len(vals)
        for level, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            check(vals, level, v, 0.005)

    trips = spark.read.parquet(os.path.join(sf001, "legacy_trips.parquet")).where(
        F.col("starttime").isNotNull() & F.col("bikeid").isNotNull())
    truth = {r[0]: (r[1], r[2]) for r in trips.groupBy("from_station_id").agg(
        F.count(F.lit(1)), F.count_distinct("bikeid")).collect()}
    for r in jobs.approx_distinct_bikes_per_station(spark, sf001).collect():
        rows, bikes = truth[r.from_station_id]
        assert r.departures == rows
        assert r.approx_bikes >= 1 and abs(r.approx_bikes - bikes) <= max(1, 0.05 * bikes)


@pytest.mark.parametrize("n,ties", [(20000, False), (50000, True)])
def test_quantiles_large_groups_tight_tolerance(spark, n, ties):
    rng = np.random.default_rng(n)
    values = rng.integers(0, 40, n).astype(float) if ties else rng.pareto(1.5, n) * 100
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(7)
    levels = [0.01, 0.5, 0.9, 0.99]
    row = sketches.quantiles(df, [], [("v", levels, ["a", "b", "c", "d"])]).first()
    for level, v in zip(levels, row):
        check(values, level, v, 0.005)


def test_distinct_estimate_at_high_cardinality(spark):
    # one group with many distinct values (dense sketch), one with a few (list mode)
    df = spark.range(0, 400000).select(
        F.when(F.col("id") < 399990, F.lit(1)).otherwise(F.lit(2)).alias("g"), (F.col("id") % 200000).alias("v"))
    got = {r.g: r for r in sketches.approx_distinct_per_group(df, "g", "v", "rows", "approx").collect()}
    assert got[1].rows == 399990 and abs(got[1].approx - 200000) <= 0.05 * 200000
    assert got[2].rows == 10 and abs(got[2].approx - 10) <= 1
