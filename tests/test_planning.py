"""Reports for planning fleet and stations, on rows worked out by hand and against brute force."""

import datetime as dt
import math
import random

import pytest

from spokestat.functions import labels
from spokestat.operators import economics, fleet, insights, modern, stations
from spokestat.plans import history
from tests.test_fleet import trips_of

RIDES = "ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz"


def _time(text):
    return dt.datetime.fromisoformat(text)


def _peaks(spark, *rides):
    rows = [(f"R{i}", kind, _time(a), _time(b)) for i, (kind, a, b) in enumerate(rides)]
    found = modern.peak_vehicles_in_use(spark.createDataFrame([*rows, *rows[:1]], RIDES)).collect()  # the first one is listed twice
    return sorted((r.rideable_type, str(r.ride_date), r.peak_rides, str(r.peak_at)) for r in found)


def test_rides_that_follow_one_another_are_never_out_together(spark):
    assert _peaks(spark, ("a", "2024-05-01 10:00", "2024-05-01 10:30"), ("a", "2024-05-01 10:30", "2024-05-01 11:00")) == [
        ("a", "2024-05-01", 1, "2024-05-01 10:00:00")]


def test_rides_over_midnight_count_on_both_days(spark):
    assert _peaks(spark, ("a", "2024-05-01 23:50", "2024-05-02 00:10"), ("b", "2024-05-01 23:00", "2024-05-02 00:00"),
                  ("b", "2024-05-01 23:30", "2024-05-01 23:40")) == [
        ("a", "2024-05-01", 1, "2024-05-01 23:50:00"), ("a", "2024-05-02", 1, "2024-05-02 00:00:00"),
        ("b", "2024-05-01", 2, "2024-05-01 23:30:00")]


def test_an_hour_without_events_keeps_the_rides_before_it(spark):
    assert _peaks(spark, ("a", "2024-05-01 08:00", "2024-05-01 12:00"), ("a", "2024-05-01 10:15", "2024-05-01 12:30"),
                  ("a", "2024-05-01 12:00", "2024-05-01 12:10")) == [("a", "2024-05-01", 2, "2024-05-01 10:15:00")]


def _apart(a, b):
    (lat, lng), (lat2, lng2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lng - lng2) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_nearest_stations_equal_brute_force_everywhere_on_the_globe(spark):
    draw = random.Random(4)
    places = [(41 + draw.random(), -87 - draw.random()) for _ in range(300)]
    places += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(40)] + [(10.0, 179.99), (90.0, 0.0), places[0]]
    points = [(round(41 + draw.random(), 2), round(-87 - draw.random(), 2)) for _ in range(150)]
    points += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)] + [(10.0, -179.99), (89.9, 120.0), (0.0, 0.0), places[0]]
    table = spark.createDataFrame([(f"S{i:03d}", *p) for i, p in enumerate(places)], "station_id string, lat double, lng double")
    found = stations.nearest_stations(spark.createDataFrame(points, "lat double, lng double"), table).collect()
    assert len(found) == len(set(points))
    for r in found:
        named = _apart((r.lat, r.lng), places[int(r.station_id[1:])])
        assert named <= min(_apart((r.lat, r.lng), p) for p in places) + 0.1 and abs(named - r.distance_m) < 0.1
    assert {r.station_id for r in found if (r.lat, r.lng) == places[0]} == {"S000"}


def test_undocked_rides_without_stations_or_position(spark):
    schema = "ride_id string, started_at timestamp_ntz, start_station_id string, start_lat double, start_lng double"
    rows = [("A", None, None, 1.0, 2.0), ("A", None, None, 1.0, 2.0), ("B", None, None, float("nan"), 2.0), ("C", None, None, None, None)]
    alone = stations.locate_undocked_rides(spark.createDataFrame(rows, schema)).collect()
    assert len(alone) == 4 and all(r.nearest_station_id is None and r.distance_m is None for r in alone)
    docked = [("D", None, "7", 1.0, 2.5), ("D", None, "7", 1.0, 1.5), ("E", None, "8", 1.0, 2.1)]
    near = stations.locate_undocked_rides(spark.createDataFrame(rows + docked, schema)).collect()
    assert sorted((r.ride_id, r.nearest_station_id) for r in near if r.ride_id == "A") == [("A", "7")] * 2
    assert all(r.distance_m == pytest.approx(0, abs=1e-3) for r in near if r.ride_id == "A") and len(near) == 4


def _forecast(spark, departures):
    months = [dt.datetime(2023 + t // 12, t % 12 + 1, 9) for t in range(34)]
    rows = [("s", m) for t, m in enumerate(months) for _ in range(departures(t))] + [(None, months[0]), ("s", dt.datetime(2022, 12, 31)), ("s", dt.datetime(2025, 11, 1))]
    found = stations.station_demand_forecast(spark.createDataFrame(rows, "start_station_id string, started_at timestamp_ntz")).collect()
    return {r.year_month: r.forecast_departures for r in found}


def test_forecast_continues_level_trend_and_season(spark):
    assert _forecast(spark, lambda t: 10) == pytest.approx({f"{y}-{m:02d}": 10 for y, m in [(2025, 11), (2025, 12), *[(2026, m) for m in range(1, 11)]]})
    grown = _forecast(spark, lambda t: t + (20 if t % 12 == 6 else 0))
    assert grown["2026-07"] == pytest.approx(42 + 20) and grown["2025-11"] == pytest.approx(34)
    assert _forecast(spark, lambda t: max(0, 12 - t))["2026-10"] == 0


def test_bikes_in_service_count_as_at_risk_but_not_as_retired(spark):
    def bike(number, first, last):
        return [(number, f"{first} 08:00:00", "Subscriber", 600, 1), (number, f"{last} 08:00:00", "Subscriber", 600, 1)]

    rows = bike(1, "2016-01-01", "2016-04-09") + bike(2, "2017-01-01", "2017-07-19") + bike(3, "2016-01-01", "2016-10-26")
    found = economics.bike_service_life(fleet.bike_rollup(trips_of(spark, rows))).orderBy("active_days").collect()
    assert [(r.category, r.active_days, r.at_risk, r.retired, r.in_service) for r in found] == [
        (labels.LOW_USE, 100, 3, 1, 0), (labels.LOW_USE, 200, 2, 0, 1), (labels.LOW_USE, 300, 1, 1, 0)]
    assert [r.survival for r in found] == pytest.approx([2 / 3, 2 / 3, 0])


def test_a_bike_has_the_tier_of_the_year_before(spark):
    rows = [(1, "2016-05-01 10:00:00", "Customer", 600, 1)] * 5 + [(2, "2016-05-01 10:00:00", "Customer", 600, 1)]
    rows += [(b, "2017-05-01 10:00:00", "Customer", 600, 1) for b in (1, 2, 3)] + [(1, "2019-05-01 10:00:00", "Customer", 600, 1)]
    trips = trips_of(spark, rows).selectExpr("*", "year(starttime) AS year")
    found = {(r.year, r.bike_id): r for r in economics.yearly_bike_economics(fleet.bike_rollup(trips, by=["year"])).collect()}
    assert {k: r.category for k, r in found.items()} == {
        (2016, 1): labels.UNKNOWN_CLASS, (2016, 2): labels.UNKNOWN_CLASS, (2017, 1): labels.PREMIUM, (2017, 2): labels.LOW_USE,
        (2017, 3): labels.UNKNOWN_CLASS, (2019, 1): labels.UNKNOWN_CLASS}
    assert sum(r.total_trips for r in found.values()) == len(rows)
    new = found[2017, 3]
    assert (new.bike_price, new.bike_lifespan, new.maintenance_cost) == pytest.approx((554.995, 3, 0.1))


def test_history_has_each_trip_once_and_is_replaced(spark, scratch):
    trips = trips_of(spark, [(1, "2016-05-01 10:00:00", "Customer", 600, 1), (None, "2017-05-01 10:00:00", "Dependent", 30, 1)])
    schema = RIDES + ", start_station_id string, start_station_name string, end_station_id string, end_station_name string, member_casual string, ride_length_seconds double"
    ride = ("A", "classic_bike", _time("2023-12-31 23:50"), _time("2024-01-01 00:10"), "7", "Pier", None, None, "member", 1200.0)
    rides = spark.createDataFrame([ride, ride, (*ride[:5], "Pier ", *ride[6:])], schema)
    for _ in range(2):
        found = history.unified_trip_history(trips.union(trips), rides, scratch).collect()
    assert sorted((r.era, r.trip_key, r.rider, r.start_station_name, r.start_year) for r in found if r.rider) == [
        ("legacy", "0", "casual", "S1", 2016), ("modern", "A", "member", "Pier", 2023), ("modern", "A", "member", "Pier ", 2023)]
    assert len(found) == 4


def test_growth_of_revenue_has_three_causes(spark):
    rows = [(1, "2015-04-01 10:00:00", "Customer", 1800, 1)] + [(1, "2016-04-01 10:00:00", "Customer", 1800, 1)] * 2
    rows += [(1, "2018-04-01 10:00:00", "Customer", 1800, 1), (1, "2019-07-01 10:00:00", "Customer", 1800, 1)]
    found = {r.year: r for r in insights.revenue_growth_drivers(trips_of(spark, rows)).collect()}
    assert set(found) == {2016, 2019}
    assert found[2016][1:] == pytest.approx((2, 19.9, 12.9, 7, 5.9, 0))
    assert found[2019][1:] == pytest.approx((1, 11.94, 1.99, 0, 0, 1.99))  # dearer in summer


def test_renamed_stations_are_one_over_both_eras(spark):
    rows = [("legacy", "7", "Oak St", 2014, "member"), ("legacy", "7", "Pier Rd", 2015, None), ("modern", "TA1", " pier rd", 2023, "casual"),
            ("modern", "7", "Elm", 2023, "member"), ("modern", "8", "  ", 2023, "member"), ("modern", None, "Elm", 2023, "member")]
    # A chain of names, each sharing an id with the next one.
    rows += [("modern", f"c{i}", f"chain {(i + k) * 37 % 40:02d}", 2024, "member") for i in range(39) for k in (0, 1)]
    trips = spark.createDataFrame(rows, "era string, start_station_id string, start_station_name string, start_year int, rider string")
    found = sorted(tuple(r) for r in history.station_demand_history(trips).collect())
    assert found == [("chain 00", 2024, 0, 39, 78, 78), ("elm", 2023, 0, 1, 1, 1),
                     ("oak st", 2014, 1, 1, 1, 1), ("oak st", 2015, 1, 1, 1, 0), ("oak st", 2023, 1, 1, 1, 0)]
