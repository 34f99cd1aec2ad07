"""Fleet segmentation and per-bike economics on hand-built trips, with brute-force checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokestat.functions import labels
from spokestat.operators import economics, fleet, insights
from spokestat.plans import seasonality
from spokestat.operators import demand
from spokestat.sources import tables

SCHEMA = ("trip_id long, starttime timestamp_ntz, stoptime timestamp_ntz, bikeid long, tripduration double, "
          "from_station_id long, from_station_name string, to_station_id long, to_station_name string, "
          "usertype string, gender string, birthyear double")


def trips_of(spark, rows):
    out = []
    for i, (bike, start, user, secs, station) in enumerate(rows):
        s = dt.datetime.fromisoformat(start)
        out.append((i, s, s + dt.timedelta(seconds=secs), bike, float(secs), station, f"S{station}", 1, "S1",
                    user, "Male", 1980.0))
    return spark.createDataFrame(out, SCHEMA)


def test_quartiles_and_tiers(spark):
    # bikes with 1, 2, 3 and 10 trips: quartiles 1.75, 2.5, 4.75
    rows = []
    for bike, n in [(1, 1), (2, 2), (3, 3), (4, 10)]:
        rows += [(bike, "2016-05-01 10:00:00", "Customer", 600, 1)] * n
    stats = fleet.bike_usage_stats(fleet.bike_rollup(trips_of(spark, rows)))
    th = fleet.usage_thresholds(stats).first()
    assert (th.trips_p25, th.trips_p50, th.trips_p75) == (1.75, 2.5, 4.75)
    cats = dict(fleet.classify_bikes(stats).select("bikeid", "category").collect())
    assert cats == {1: labels.LOW_USE, 2: labels.ECONOMY, 3: labels.STANDARD, 4: labels.PREMIUM}


def test_equal_load_is_all_low_use(spark):
    rows = [(b, "2016-05-01 10:00:00", "Subscriber", 600, 1) for b in range(5)]
    stats = fleet.bike_usage_stats(fleet.bike_rollup(trips_of(spark, rows)))
    assert {r.category for r in fleet.classify_bikes(stats).collect()} == {labels.LOW_USE}


def test_active_days_and_subscription_allocation(spark):
    rows = [
        (7, "2014-05-03 23:00:00", "Subscriber", 600, 1),
        (7, "2016-01-10 08:00:00", "Subscriber", 600, 2),
        (7, "2016-02-10 08:00:00", "Subscriber", 600, 3),
        (7, "2016-02-11 01:00:00", "Customer", 600, 3),
        (8, "2017-06-01 23:00:00", "Customer", 600, 1),
        (8, "2017-06-02 01:00:00", "Customer", 600, 1),
    ]
    roll = fleet.bike_rollup(trips_of(spark, rows))
    subs = {r.bikeid: r for r in economics.subscription_revenue_table(roll).collect()}
    assert subs[7].subscription_revenue == pytest.approx(75 * 1 * 1 / 4 + 9.95 * 2 * 2 / 4)
    assert subs[7].subscription_revenue == pytest.approx(28.70, abs=0.005)
    act = {r.bikeid: r.active_days for r in economics.bike_activity(roll).collect()}
    assert act[8] == 1


def test_economics_identities_and_zero_revenue(spark):
    rows = [(1, "2017-03-01 10:00:00", "Subscriber", 600, 1), (1, "2017-04-01 10:00:00", "Subscriber", 600, 2)]
    rows += [(2, "2017-03-01 10:00:00", "Customer", 4000, 1)] * 3
    econ = economics.bike_economics(fleet.bike_rollup(trips_of(spark, rows)))
    for r in econ.collect():
        costs = r.depreciation_cost + r.maintenance_cost + r.insurance_cost + r.storage_cost + r.marketing_cost
        assert r.total_costs == pytest.approx(costs)
        assert r.profit == pytest.approx(r.total_revenue - r.total_costs)

    # a bike ridden only on short member-tariff trips by non-subscribers earns nothing
    free = [(5, "2018-03-01 10:00:00", "Dependent", 600, 1), (5, "2018-03-09 10:00:00", None, 900, 1)]
    r = economics.bike_economics(fleet.bike_rollup(trips_of(spark, free))).first()
    assert r.total_revenue == 0.0 and r.profit < 0 and r.profit_margin == 0.0


def test_scores_of_constant_metric(spark):
    rows = [(b, "2016-05-01 10:00:00", "Subscriber", 600, 1) for b in range(4)]
    econ = economics.bike_economics(fleet.bike_rollup(trips_of(spark, rows)))
    scores = insights.category_scores(econ).collect()
    assert len(scores) == 15
    # every bike is low-use, so the top three tiers have no bikes
    assert all(r.score is None for r in scores)


def test_unknown_class_lookup(spark):
    bikes = spark.createDataFrame([(1,), (2,)], "bikeid long")
    classes = spark.createDataFrame([(1, labels.PREMIUM, labels.MIXED)], "bikeid long, category string, flavor string")
    got = {r.bikeid: (r.category, r.flavor) for r in fleet.attach_bike_class(bikes, classes).collect()}
    assert got[2] == (labels.UNKNOWN_CLASS, labels.UNKNOWN_CLASS)
    assert economics.bike_price(F.lit(labels.UNKNOWN_CLASS)) is not None


def test_cube_summaries_equal_direct_summaries(spark, sf001):
    trips = tables.legacy_trips(spark, sf001)
    cube = seasonality.demand_cube(trips)
    derived = seasonality.summaries_from_cube(cube)
    direct = {"monthly_summary": demand.monthly_summary(trips), "season_summary": demand.season_summary(trips),
              "weekday_summary": demand.weekday_summary(trips), "day_part_summary": demand.day_part_summary(trips),
              "weekday_hour_matrix": demand.weekday_hour_matrix(trips),
              "year_season_matrix": demand.year_season_matrix(trips)}
    from tests.compare import assert_same_rows
    for name, df in direct.items():
        assert_same_rows(derived[name].toPandas(), df.toPandas(), name)


def test_matrix_totals_trip_count(spark, sf001):
    trips = tables.legacy_trips(spark, sf001)
    m = demand.weekday_hour_matrix(trips)
    total = m.select(sum(F.col(f"h{h:02d}") for h in range(24)).alias("t")).agg(F.sum("t")).first()[0]
    assert total == trips.count()
