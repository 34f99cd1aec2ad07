"""How many bikes and docks stations need, and which bikes to move between them at night."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokestat.functions import calendar as cal
from spokestat.operators.stations import EARTH_RADIUS_METRES


def station_stock_needs(rides: DataFrame) -> DataFrame:
    """Per station and date: the bikes and free docks it needs at midnight to never run empty or full.

    Departures and arrivals are summed in time order within each hour, and the
    totals of earlier hours are added afterwards, so a busy station's day is spread
    over many tasks. What happens at one instant takes effect together. An end of a
    ride without a station is left out.
    """
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"), F.lit(1).alias("out")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"), F.lit(0).alias("out")))
    instants = (rides.select(F.inline(ends)).where(F.col("station_id").isNotNull()).groupBy("station_id", "at")
                .agg(F.sum("out").alias("departures"), F.sum(1 - F.col("out")).alias("arrivals"))
                .withColumn("hour", cal.hour_start("at")))
    excess = F.sum(F.col("departures") - F.col("arrivals"))
    hours = (instants.withColumn("missing", excess.over(Window.partitionBy("station_id", "hour").orderBy("at")))
             .groupBy("station_id", "hour")
             .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
                  F.max("missing").alias("most"), F.min("missing").alias("least")))
    day = F.to_date("hour").alias("event_date")
    earlier = Window.partitionBy("station_id", "event_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("*", day).withColumn("before", F.coalesce(excess.over(earlier), F.lit(0)))
    return hours.groupBy("station_id", "event_date").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.greatest(F.max(F.col("before") + F.col("most")), F.lit(0)).alias("bikes_needed"),
        F.greatest(-F.min(F.col("before") + F.col("least")), F.lit(0)).alias("docks_needed"))


def _metres(place: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Great-circle distances from one point on the unit sphere to others."""
    chord = np.sqrt(((others - place) ** 2).sum(axis=1))
    return 2 * EARTH_RADIUS_METRES * np.arcsin(np.minimum(chord / 2, 1))


def least_distance_moves(places: np.ndarray, spare: np.ndarray) -> list[tuple[int, int, int, float]]:
    """Moves ``(from, to, bikes, metres)`` of least total distance that bring every station's ``spare`` bikes to 0.

    ``places`` are points on the unit sphere; negative ``spare`` means that bikes
    are missing, and all of it sums to 0. Each spare bike goes along the shortest path
    to a missing one, where a path may redirect bikes that were assigned before.
    Prices of the stations keep all lengths positive. Memory grows with the
    number of stations, as distances are worked out one row at a time.
    """
    givers, takers = np.flatnonzero(spare > 0), np.flatnonzero(spare < 0)
    left, open_ = spare[givers].copy(), -spare[takers]
    targets = places[takers]
    price, worth = np.zeros(len(givers)), np.zeros(len(takers))
    moved: list[dict[int, int]] = [{} for _ in takers]  # of each taker: bikes by giver
    for giver in range(len(givers)):
        while left[giver]:
            reached = {giver: 0.0}
            came_by: dict[int, int] = {}
            length = _metres(places[givers[giver]], targets) - price[giver] - worth
            source = np.full(len(takers), giver)
            fixed = np.zeros(len(takers), bool)
            while True:
                end = int(np.argmin(np.where(fixed, np.inf, length)))
                fixed[end] = True
                if open_[end]:
                    break
                for other in moved[end]:
                    if other not in reached:
                        reached[other], came_by[other] = length[end], end
                        detour = length[end] + _metres(places[givers[other]], targets) - price[other] - worth
                        shorter = ~fixed & (detour < length)
                        length[shorter], source[shorter] = detour[shorter], other
            for other, at in reached.items():
                price[other] += length[end] - at
            worth[fixed] -= length[end] - length[fixed]
            path, taker = [], end
            while True:
                path.append((int(source[taker]), taker))
                if path[-1][0] == giver:
                    break
                taker = came_by[path[-1][0]]
            redirected = [(other, came_by[other]) for other, _ in path[:-1]]
            bikes = int(min(left[giver], open_[end], *(moved[t][g] for g, t in redirected)))
            for g, t in path:
                moved[t][g] = moved[t].get(g, 0) + bikes
            for g, t in redirected:
                moved[t][g] -= bikes
                if not moved[t][g]:
                    del moved[t][g]
            left[giver] -= bikes
            open_[end] -= bikes
    return [(int(givers[g]), int(takers[t]), n, float(_metres(places[givers[g]], targets[t : t + 1])[0]))
            for t, by in enumerate(moved) for g, n in by.items()]


def _known(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.isnan(column)


def overnight_rebalancing_plan(rides: DataFrame) -> DataFrame:
    """The moves of least total distance that undo each day's drift of bikes between stations.

    Rides are summed to one number per date and station before any plan is made.
    Each date is then planned in a task of its own, which holds a row for each station
    out of balance, however many rides there were. A station lies at the mean of all ride ends there.
    Rides that lack a station or a position are left out.
    """
    whole = rides.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
                        & _known("start_lat") & _known("start_lng") & _known("end_lat") & _known("end_lng"))
    ends = F.array(*[
        F.struct(F.col(f"{end}_station_id").alias("station_id"), F.to_date("started_at").alias("ride_date"),
                 F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lng").alias("lng"), F.lit(change).alias("spare"))
        for end, change in (("start", -1), ("end", 1))])
    days = whole.select(F.inline(ends)).groupBy("station_id", "ride_date").agg(
        F.sum("spare").alias("spare"), F.sum("lat").alias("lat"), F.sum("lng").alias("lng"), F.count("*").alias("ends"))
    # Days of one station are few, so its position comes from a window over them and the rides are read once.
    station = Window.partitionBy("station_id")
    lat, lng = (F.radians(F.sum(c).over(station) / F.sum("ends").over(station)) for c in ("lat", "lng"))
    uneven = (days.select("station_id", "ride_date", "spare", lat.alias("lat"), lng.alias("lng")).where("spare <> 0")
              .select("ride_date", "station_id", "spare", (F.cos("lat") * F.cos("lng")).alias("x"),
                      (F.cos("lat") * F.sin("lng")).alias("y"), F.sin("lat").alias("z")))

    def plan(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("station_id", ignore_index=True)
        moves = least_distance_moves(day[["x", "y", "z"]].to_numpy(), day["spare"].to_numpy())
        out = pd.DataFrame(moves, columns=["from_station_id", "to_station_id", "bikes", "distance_m"])
        for end in ("from_station_id", "to_station_id"):
            out[end] = day["station_id"].to_numpy()[out[end]]
        out.insert(0, "ride_date", day["ride_date"].iloc[0])
        return out

    return uneven.groupBy("ride_date").applyInPandas(
        plan, "ride_date date, from_station_id string, to_station_id string, bikes bigint, distance_m double")
