"""Summaries of the cleaned 2023-2025 rides.

Input is the merged ride table (:func:`spokestat.operators.cleaning.clean_rides`):
wall-clock ``started_at``, signed ``ride_length_seconds`` and the folder
``year``. Calendar keys come from the start time, so a late ride counts in
the month it started, not the file it was listed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokestat.functions import calendar as cal
from spokestat.functions import labels
from spokestat.functions.numeric import percent, round2
from spokestat.operators.demand import with_domain

MEMBER = "member"


def modern_monthly_summary(rides: DataFrame) -> DataFrame:
    """Rides, mean length and member share per calendar month of the start."""
    n = F.count(F.lit(1))
    return (rides.select(F.year("started_at").alias("start_year"), F.month("started_at").alias("start_month"),
                         "ride_length_seconds", "member_casual")
            .groupBy("start_year", "start_month")
            .agg(n.alias("rides"),
                 round2(F.avg("ride_length_seconds")).alias("avg_ride_length"),
                 round2(percent(F.count_if(F.col("member_casual") == MEMBER), n)).alias("member_pct"))
            .orderBy("start_year", "start_month"))


def modern_day_part_summary(rides: DataFrame) -> DataFrame:
    """Rides and mean length per part of the day and rider type."""
    return (rides.select(cal.day_part("started_at").alias("time_period"), "member_casual", "ride_length_seconds")
            .groupBy("time_period", "member_casual")
            .agg(F.count(F.lit(1)).alias("rides"), round2(F.avg("ride_length_seconds")).alias("avg_ride_length")))


def rideable_mix_by_month(rides: DataFrame) -> DataFrame:
    """Share of each vehicle type among a month's rides.

    The month totals are a window over the already aggregated (month, type)
    rows, partitioned by month: a few rows per partition.
    """
    agg = (rides.select(cal.year_month("started_at").alias("year_month"), "rideable_type")
           .groupBy("year_month", "rideable_type").agg(F.count(F.lit(1)).alias("rides")))
    month_total = F.sum("rides").over(Window.partitionBy("year_month"))
    return agg.withColumn("share_pct", percent(F.col("rides"), month_total))


def modern_station_activity(rides: DataFrame) -> DataFrame:
    """Departures, member departures and mean length per start station code."""
    return (rides.where(F.col("start_station_id").isNotNull())
            .groupBy("start_station_id")
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.count_if(F.col("member_casual") == MEMBER).alias("member_departures"),
                 F.avg("ride_length_seconds").alias("avg_ride_length")))


def year_over_year_demand(rides: DataFrame, years: tuple[int, ...] = (2023, 2024, 2025)) -> DataFrame:
    """Rides per calendar month side by side for each year; always twelve rows."""
    year = F.col("y")
    rows = (rides.select(F.month("started_at").alias("month_num"), F.year("started_at").alias("y"))
            .where(year.isin(*years)))
    agg = (with_domain(rows, "month_num", list(range(1, len(labels.MONTHS) + 1))).groupBy("month_num")
           .agg(*[F.count_if(year == y).alias(f"rides_{y}") for y in years]))
    return agg.select(F.col("month_num").cast("int").alias("month_num"),
                      *[F.col(f"rides_{y}").cast("long").alias(f"rides_{y}") for y in years]).orderBy("month_num")


def modern_season_summary(rides: DataFrame) -> DataFrame:
    """Rides, mean length and member share per season of the start, years pooled."""
    n = F.count(F.lit(1))
    return (rides.select(cal.season_position("started_at").alias("position"), "ride_length_seconds", "member_casual")
            .groupBy("position")
            .agg(n.alias("rides"), round2(F.avg("ride_length_seconds")).alias("avg_ride_length"),
                 round2(percent(F.count_if(F.col("member_casual") == MEMBER), n)).alias("member_pct"))
            .select(F.element_at(F.array(*[F.lit(s) for s, _ in labels.SEASONS]), F.col("position")).alias("season_ru"),
                    "rides", "avg_ride_length", "member_pct"))


def modern_weekday_hour_matrix(rides: DataFrame) -> DataFrame:
    """Cleaned rides by start weekday (rows, Monday 0) and start hour (``h00``..``h23``);
    all seven weekdays always present, empty cells 0."""
    hour = F.col("hour")
    rows = rides.select(cal.weekday("started_at").alias("weekday"), F.hour("started_at").alias("hour"))
    agg = (with_domain(rows, "weekday", list(range(7))).groupBy("weekday")
           .agg(*[F.count_if(hour == h).alias(f"h{h:02d}") for h in range(24)]))
    wd = F.col("weekday")
    return agg.select(
        wd.cast("int").alias("weekday"),
        F.element_at(F.array(*[F.lit(x) for x in labels.WEEKDAYS]), wd + 1).alias("day_of_week_ru"),
        *[F.col(f"h{h:02d}").cast("long").alias(f"h{h:02d}") for h in range(24)],
    ).orderBy("weekday")


def member_conversion_by_station(rides: DataFrame) -> DataFrame:
    """Per start station code and start year: rides and member share (percent, unrounded)."""
    n = F.count(F.lit(1))
    return (rides.where(F.col("start_station_id").isNotNull())
            .groupBy("start_station_id", F.year("started_at").alias("start_year"))
            .agg(n.alias("rides"), percent(F.count_if(F.col("member_casual") == MEMBER), n).alias("member_pct")))


# Vehicle types that need charging.
ELECTRIC_TYPES = ("electric_bike", "electric_scooter")


def electric_share_by_station(rides: DataFrame) -> DataFrame:
    """Per start station code: rides, rides on electric vehicles and their
    share in percent (unrounded), to plan charging at docks."""
    n = F.count(F.lit(1))
    electric = F.count_if(F.col("rideable_type").isin(*ELECTRIC_TYPES))
    return (rides.where(F.col("start_station_id").isNotNull()).groupBy("start_station_id")
            .agg(n.alias("rides"), electric.alias("electric_rides"), percent(electric, n).alias("electric_pct")))


def peak_vehicles_in_use(rides: DataFrame) -> DataFrame:
    """Per date and vehicle type: the most rides under way at one instant, and the first such instant.

    A ride is under way from its start to just before its end; equal rides count once.
    Starts and ends are summed in time order within each hour. The rides open when an
    hour begins come from the totals of the hours before it, so a busy day is spread
    over many tasks.
    """
    once = (rides.select("ride_id", "rideable_type", "started_at", "ended_at")
            .where(F.col("started_at") < F.col("ended_at")).dropDuplicates())
    first, last = F.to_date("started_at"), F.to_date("ended_at")
    # A midnight that a ride crosses is an instant of its own, so that the new date sees the ride.
    midnights = F.when(last > first, F.sequence(F.date_add(first, 1), last)).otherwise(F.array().cast("array<date>"))
    changes = F.concat(
        F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")), F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change"))),
        F.transform(midnights, lambda d: F.struct(d.cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))))
    moves = once.select("rideable_type", F.inline(changes)).withColumn("hour", cal.hour_start("at"))
    within = Window.partitionBy("rideable_type", "hour").orderBy("at")  # equal instants are summed together
    hours = (moves.withColumn("open", F.sum("change").over(within))
             .groupBy("rideable_type", "hour")
             .agg(F.max("open").alias("most"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("at"), F.sum("change").alias("change")))
    before = Window.partitionBy("rideable_type").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    peaks = hours.withColumn("most", F.col("most") + F.coalesce(F.sum("change").over(before), F.lit(0)))
    return (peaks.where(F.col("most") > 0).groupBy(F.to_date("hour").alias("ride_date"), "rideable_type")
            .agg(F.max("most").alias("peak_rides"), F.min_by("at", F.struct(-F.col("most"), "at")).alias("peak_at")))
