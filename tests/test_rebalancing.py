"""Stock needs and nightly moves of bikes, on rows worked out by hand and against brute force."""

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from spokestat.operators import rebalancing

RIDES = ("start_station_id string, end_station_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
         "start_lat double, start_lng double, end_lat double, end_lng double")


def _rides(spark, *rides):
    """Rides of (start station, end station, start time, end time), each at the place of its station's number."""
    at = dt.datetime.fromisoformat
    place = {"A": (41.0, -87.0), "B": (41.1, -87.0), "C": (41.3, -87.0), None: (None, None)}
    return spark.createDataFrame([(a, b, at(s), at(e), *place[a], *place[b]) for a, b, s, e in rides], RIDES)


def _needs(spark, *rides):
    found = rebalancing.station_stock_needs(_rides(spark, *rides)).collect()
    return {(r.station_id, r.event_date.day): (r.departures, r.arrivals, r.bikes_needed, r.docks_needed) for r in found}


def test_stock_needs_follow_the_order_of_events(spark):
    assert _needs(spark, ("A", None, "2024-05-01 08:00", "2024-05-01 08:20"), ("A", None, "2024-05-01 09:00", "2024-05-01 09:20"),
                  (None, "A", "2024-05-01 08:10", "2024-05-01 08:30")) == {("A", 1): (2, 1, 1, 0)}
    assert _needs(spark, ("A", "B", "2024-05-01 08:00", "2024-05-01 08:20"), ("B", "A", "2024-05-01 07:00", "2024-05-01 08:00")) == {
        ("A", 1): (1, 1, 0, 0), ("B", 1): (1, 1, 1, 0)}


def test_each_date_starts_anew_and_takes_its_own_events(spark):
    assert _needs(spark, ("A", "B", "2024-05-01 23:50", "2024-05-02 00:10"), ("A", "B", "2024-05-01 23:50", "2024-05-02 00:10"),
                  ("B", "B", "2024-05-02 10:00", "2024-05-02 11:00")) == {("A", 1): (2, 0, 2, 0), ("B", 2): (1, 3, 0, 2)}


def test_a_ride_is_undone_by_one_move(spark):
    day = ("2024-05-01 23:50", "2024-05-02 00:10")
    rides = _rides(spark, ("A", "B", *day), ("C", "C", *day), (None, "B", *day), ("A", None, *day))
    moves = rebalancing.overnight_rebalancing_plan(rides).collect()
    assert [(str(m.ride_date), m.from_station_id, m.to_station_id, m.bikes) for m in moves] == [("2024-05-01", "B", "A", 1)]
    assert moves[0].distance_m == pytest.approx(6_371_000 * np.radians(0.1))
    assert rebalancing.overnight_rebalancing_plan(rides.where("false")).count() == 0


def test_rides_on_a_line_are_undone_past_the_station_between(spark):
    day = ("2024-05-01 10:00", "2024-05-01 10:10")
    moves = rebalancing.overnight_rebalancing_plan(_rides(spark, *[("A", "B", *day)] * 2, *[("B", "C", *day)] * 3)).collect()
    assert sorted((m.from_station_id, m.to_station_id, m.bikes) for m in moves) == [("C", "A", 2), ("C", "B", 1)]


def test_moves_have_the_least_distance_of_all_pairings():
    draw = random.Random(8)
    for _ in range(150):
        bikes = draw.randint(1, 6)
        places = np.array([[draw.gauss(0, 1) for _ in range(3)] for _ in range(7)])
        places /= np.linalg.norm(places, axis=1)[:, None]
        places[1] = places[0]
        givers, takers = ([draw.choice(side) for _ in range(bikes)] for side in ((0, 2, 4), (1, 3, 5, 6)))
        spare = np.zeros(7, int)
        np.add.at(spare, givers, 1)
        np.add.at(spare, takers, -1)
        moves = rebalancing.least_distance_moves(places, spare)
        balance = Counter()
        for a, b, n, _ in moves:
            assert n > 0
            balance[a] += n
            balance[b] -= n
        assert [balance[i] for i in range(7)] == list(spare)

        def metres(a, b):
            return 6_371_000 * np.arccos(np.clip(places[a] @ places[b], -1, 1))

        best = min(sum(map(metres, givers, order)) for order in itertools.permutations(takers))
        assert sum(n * d for *_, n, d in moves) == pytest.approx(best, rel=1e-6, abs=1)
