"""Station reports over the merged rides: undocked rides near stations, and monthly demand forecasts."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokestat.session import materialize

EARTH_RADIUS_METRES = 6_371_000.0

#: Cells per axis of the unit cube at each level of the search: from about 6,400 km down to 1.6 km a cell.
SEARCH_LEVELS = (1, 8, 64, 512, 4096)


def _on_sphere(lat: str, lng: str) -> dict[str, Column]:
    """Coordinates on the unit sphere. Straight lines between points order them as great circles do, across any meridian."""
    a, b = F.radians(lat), F.radians(lng)
    return {"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)}


def _cell(per_axis: int) -> Column:
    """Number of the cube that holds a point."""
    x, y, z = (F.floor(F.col(c) * per_axis) + per_axis for c in "xyz")
    side = 2 * per_axis + 1
    return (x * side + y) * side + z


def _boxes(stations: DataFrame, parent: Column, cell: Column) -> DataFrame:
    """The bounding box of the stations in each cell, with the cell of the level above."""
    edges = [f(c).alias(f"{c}_{name}") for c in "xyz" for f, name in ((F.min, "from"), (F.max, "to"))]
    return stations.groupBy(parent.alias("parent"), cell.alias("inner_cell")).agg(*edges)


def nearest_stations(points: DataFrame, stations: DataFrame) -> DataFrame:
    """The station nearest to each distinct ``lat``, ``lng`` of ``points``, and its distance in metres.

    ``stations`` has ``station_id``, ``lat`` and ``lng``. The search goes down a grid
    of ever smaller cells. At each level a point keeps only the cells whose bounding
    box may hold its nearest station, so it meets a handful of cells and the
    stations within them, never all stations. Of equally near stations the one with
    the least id counts; without stations there are no rows.
    """
    stations = stations.withColumns(_on_sphere("lat", "lng")).drop("lat", "lng")
    point = ["lat", "lng", "x", "y", "z"]
    nearest = sum((F.greatest(F.col(f"{c}_from") - F.col(c), F.col(c) - F.col(f"{c}_to"), F.lit(0.0)) ** 2 for c in "xyz"), F.lit(0.0))
    farthest = sum((F.greatest(F.col(c) - F.col(f"{c}_from"), F.col(f"{c}_to") - F.col(c)) ** 2 for c in "xyz"), F.lit(0.0))
    # All points start in one cell; the boxes of the first level are 27 at most.
    search = points.select("lat", "lng").distinct().withColumns(_on_sphere("lat", "lng")).withColumn("cell", F.lit(0).cast("long"))
    top = F.broadcast(_boxes(stations, F.lit(0).cast("long"), _cell(SEARCH_LEVELS[0])))
    for boxes in [top, *(_boxes(stations, _cell(a), _cell(b)) for a, b in pairwise(SEARCH_LEVELS))]:
        met = search.join(boxes, F.col("cell") == F.col("parent")).select(*point, F.col("inner_cell").alias("cell"),
                                                                         nearest.alias("nearest"), farthest.alias("farthest"))
        bound = F.min("farthest").over(Window.partitionBy("lat", "lng"))
        search = met.withColumn("bound", bound).where(F.col("nearest") <= F.col("bound")).select(*point, "cell")
    inside = stations.select("station_id", _cell(SEARCH_LEVELS[-1]).alias("cell"), *[F.col(c).alias(f"{c}_to") for c in "xyz"])
    apart = F.sqrt(sum(((F.col(c) - F.col(f"{c}_to")) ** 2 for c in "xyz"), F.lit(0.0)))
    best = search.join(inside, "cell").groupBy("lat", "lng").agg(F.min(F.struct(apart.alias("chord"), "station_id")).alias("best"))
    metres = 2 * EARTH_RADIUS_METRES * F.asin(F.least(F.col("best.chord") / 2, F.lit(1.0)))
    return best.select("lat", "lng", "best.station_id", metres.alias("distance_m"))


def locate_undocked_rides(rides: DataFrame) -> DataFrame:
    """Each ride without a start station, with the station nearest to where it began.

    A station lies at the mean start of its rides. Many undocked rides share their
    rounded position, so each position is looked up once. Without any station, or
    for a ride without a position, station and distance are NULL.
    """
    position = [F.nanvl(F.col(c), F.lit(None)).alias(a) for c, a in (("start_lat", "lat"), ("start_lng", "lng"))]
    starts = rides.select("start_station_id", *position).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    docked = starts.where(F.col("start_station_id").isNotNull())
    stations = materialize(docked.groupBy(F.col("start_station_id").alias("station_id"))
                           .agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng")), "stations")
    near = nearest_stations(starts.where(F.col("start_station_id").isNull()), stations)
    undocked = rides.where(F.col("start_station_id").isNull()).select("ride_id", "started_at", "start_lat", "start_lng")
    same_place = (F.col("start_lat") == F.col("lat")) & (F.col("start_lng") == F.col("lng"))
    return undocked.join(near, same_place, "left").select(
        "ride_id", "started_at", "start_lat", "start_lng", F.col("station_id").alias("nearest_station_id"), "distance_m")


#: The months whose departures the forecast is fitted to: the first one (year, month) and their number.
FORECAST_START, FORECAST_MONTHS = (2023, 1), 34

#: Forecasts below this count as no departures.
LEAST_FORECAST = 0.001


def station_demand_forecast(rides: DataFrame, start: tuple[int, int] = FORECAST_START, months: int = FORECAST_MONTHS) -> DataFrame:
    """Departures expected at each station in each of the twelve months after the fitted ones.

    The model has one slope over time and a level for each calendar month, fitted to
    each station by least squares; months without departures count as 0. Once each
    calendar month is measured from its own mean time, the slope no longer depends
    on the levels, so it is a sum over rides of known weights. One aggregation per
    station gives everything, and a busy station is summed before the shuffle.
    """
    if months <= 12:
        raise ValueError("a slope needs more than twelve months")
    year, month = start
    times = [range(m, months, 12) for m in range(12)]  # of each calendar month, counted from the first fitted one
    mean = [sum(t) / len(t) for t in times]
    spread = sum((t - mean[m]) ** 2 for m in range(12) for t in times[m])
    t = (F.year("started_at") - year) * 12 + F.month("started_at") - month
    place = F.element_at(F.array(*[F.lit(m) for m in mean]), F.col("t") % 12 + 1)
    sums = (rides.select("start_station_id", t.alias("t"))
            .where(F.col("start_station_id").isNotNull() & F.col("t").between(0, months - 1))
            .groupBy("start_station_id")
            .agg((F.sum(F.col("t") - place) / spread).alias("slope"),
                 *[F.count_if(F.col("t") % 12 == m).alias(f"rides_{m}") for m in range(12)]))
    ahead = []
    for t_next in range(months, months + 12):
        m, since = t_next % 12, month - 1 + t_next
        value = F.col(f"rides_{m}") / len(times[m]) + F.col("slope") * (t_next - mean[m])
        ahead.append(F.struct(F.lit(f"{year + since // 12:04d}-{since % 12 + 1:02d}").alias("year_month"),
                              F.when(value < LEAST_FORECAST, 0.0).otherwise(value).alias("forecast_departures")))
    return sums.select("start_station_id", F.inline(F.array(*ahead)))
