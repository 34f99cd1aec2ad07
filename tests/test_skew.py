"""Results stay exact when one bike and one station carry a third of all trips."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from spokestat.operators import fleet, insights
from tests.test_fleet import SCHEMA


def test_hot_bike_and_hot_station(spark):
    rng = np.random.default_rng(11)
    n = 30000
    hot = rng.random(n) < 1 / 3
    bikes = np.where(hot, 1, rng.integers(2, 400, n))
    stations = np.where(rng.random(n) < 1 / 3, 7, rng.integers(1, 300, n))
    start = dt.datetime(2014, 1, 1)
    rows = []
    for i in range(n):
        s = start + dt.timedelta(minutes=int(rng.integers(0, 3_000_000)))
        secs = float(rng.integers(60, 7200))
        user = "Subscriber" if rng.random() < 0.7 else "Customer"
        rows.append((i, s, s + dt.timedelta(seconds=secs), int(bikes[i]), secs, int(stations[i]), "S", 1, "S",
                     user, "Male", 1980.0))
    trips = spark.createDataFrame(rows, SCHEMA).repartition(16)
    got = fleet.bike_usage_stats(fleet.bike_rollup(trips)).toPandas().set_index("bikeid").sort_index()
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])
    exp = pdf.groupby("bikeid").agg(total_trips=("trip_id", "count"), unique_stations=("from_station_id", "nunique"),
                                    total=("tripduration", "sum"))
    assert (got.total_trips == exp.total_trips).all()
    assert (got.unique_stations == exp.unique_stations).all()
    assert got.total_duration.values == pytest.approx(np.rint(exp.total.values * 100) / 100)
    stations_out = insights.station_activity(trips).toPandas().set_index("from_station_id").sort_index()
    exp_st = pdf.groupby("from_station_id").agg(departures=("trip_id", "count"), distinct_bikes=("bikeid", "nunique"))
    assert (stations_out.departures == exp_st.departures).all()
    assert (stations_out.distinct_bikes == exp_st.distinct_bikes).all()


def test_idle_gaps_of_a_hot_bike_cut_into_chunks(spark):
    rng = np.random.default_rng(5)
    rows = []
    for bike, n in [(1, 20000), (2, 3), (3, 1)]:
        starts = np.sort(rng.integers(0, 400 * 86400, n))
        for i, s in enumerate(starts):
            t = dt.datetime(2015, 1, 1) + dt.timedelta(seconds=int(s))
            rows.append((len(rows), t, t, bike, 60.0, 1, "S", 1, "S", "Subscriber", "Male", 1980.0))
    trips = spark.createDataFrame(rows, SCHEMA).repartition(9)
    got = {r.bikeid: r for r in fleet.bike_idle_gaps(trips).collect()}
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")]).sort_values(["bikeid", "starttime"])
    for bike, g in pdf.groupby("bikeid"):
        gaps = g.starttime.diff().dt.total_seconds().dropna() / 86400
        assert got[bike].trips == len(g)
        if len(gaps):
            assert got[bike].longest_gap_days == pytest.approx(gaps.max())
        else:
            assert got[bike].longest_gap_days is None
        assert got[bike].long_gaps == int((gaps > 30).sum())
