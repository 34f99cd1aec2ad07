"""Fleet segmentation: per-bike usage, fleet-wide thresholds, load tiers and flavors.

The trip table is reduced to one row per bike in a single aggregation
(:func:`bike_rollup`). Its counts, sums, minima and maxima combine map-side,
so a bike that carries a third of all trips still reaches its reducer as one
partial row per map task. The only distinct count (origin stations) is planned
by Spark as a two-level aggregation keyed first by (bike, station), which
spreads a hot bike over many reducers.

Fleet-wide thresholds are exact percentiles over the per-bike rows; they are
attached to every bike as a scalar subquery, which Spark runs once and
inlines as a constant, so classification needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokestat.functions import fares, labels, rider
from spokestat.functions.calendar import micros_between
from spokestat.functions.numeric import round2
from spokestat.session import materialize

# Subscription fee eras: a yearly fee in the early era, a monthly fee later.
EARLY_FEE_YEARS = (2013, 2015)
LATE_FEE_YEARS = (2016, 2019)


def priced_trips(trips: DataFrame, book: fares.TariffBook = fares.DEFAULT_TARIFFS) -> DataFrame:
    """Each trip with its fare before and after the season factor."""
    base = fares.base_fare("starttime", "usertype", "tripduration", book)
    factor = fares.season_factor("starttime", book)
    return trips.select(
        "trip_id", "starttime", "usertype", "tripduration",
        base.alias("base_fare"), factor.alias("season_factor"), (base * factor).alias("trip_revenue"),
    )


def _era_flags(st: Column, usertype: Column) -> tuple[Column, Column]:
    sub = rider.is_subscriber(usertype)
    year = F.year(st)
    return sub & year.between(*EARLY_FEE_YEARS), sub & year.between(*LATE_FEE_YEARS)


def bike_rollup(trips: DataFrame, book: fares.TariffBook = fares.DEFAULT_TARIFFS, by: Sequence[str] = ()) -> DataFrame:
    """One row per bike (and value of the columns ``by``) with every per-bike input of the fleet reports.

    Distinct fee years (three possible) and distinct fee months (48 possible)
    are gathered as bit masks with ``bit_or``, an ordinary mergeable
    aggregate, instead of extra distinct aggregations.
    """
    st, ut = F.col("starttime"), F.col("usertype")
    early, late = _era_flags(st, ut)
    year, month = F.year(st), F.month(st)
    one = F.lit(1).cast("long")
    early_bit = F.when(early, F.call_function("shiftleft", one, year - EARLY_FEE_YEARS[0]))
    late_bit = F.when(late, F.call_function("shiftleft", one, (year - LATE_FEE_YEARS[0]) * 12 + month - 1))
    cents = fares.revenue_cents(fares.trip_revenue("starttime", "usertype", "tripduration", book))
    return trips.groupBy(*by, "bikeid").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("tripduration").alias("mean_duration"),
        F.sum("tripduration").alias("sum_duration"),
        F.count_distinct("from_station_id").alias("unique_stations"),
        F.count_if(rider.is_subscriber(ut)).alias("subscriber_trips"),
        F.min(st).alias("first_start"),
        F.max(st).alias("last_start"),
        F.coalesce(F.sum(cents), F.lit(0)).alias("fare_cents"),
        F.count_if(early).alias("early_trips"),
        F.count_if(late).alias("late_trips"),
        F.coalesce(F.bit_count(F.bit_or(early_bit)), F.lit(0)).cast("long").alias("early_years"),
        F.coalesce(F.bit_count(F.bit_or(late_bit)), F.lit(0)).cast("long").alias("late_months"),
    )


def materialized_rollup(trips: DataFrame, book: fares.TariffBook = fares.DEFAULT_TARIFFS, by: Sequence[str] = ()) -> DataFrame:
    """The bike rollup, written once as a table in the shared checkpoint folder.

    Every fleet report reads the rollup at least twice (the thresholds, then
    the per-bike projection). Writing the fleet-sized table once means the
    trips are scanned and aggregated exactly once, and a lost executor
    re-reads the table instead of re-aggregating the trips.
    """
    return materialize(bike_rollup(trips, book, by), "bike_rollup")


def usage_columns() -> list[Column]:
    """The per-bike usage statistics, rounded as the segmentation reads them."""
    return [
        F.col("bikeid"),
        F.col("n").alias("total_trips"),
        round2(F.col("mean_duration")).alias("avg_duration"),
        round2(F.col("sum_duration")).alias("total_duration"),
        F.col("unique_stations"),
        round2(F.col("subscriber_trips") / F.col("n")).alias("subscriber_ratio"),
    ]


def bike_usage_stats(rollup: DataFrame) -> DataFrame:
    """Trips, mean and total seconds, distinct origin stations and subscriber
    share of each bike (rounded to two decimals)."""
    return rollup.select(*usage_columns())


def usage_thresholds(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact, linearly interpolated quartiles of trips per bike and the 75th
    percentile of distinct origin stations, over all bikes or per value of ``by``.

    ``percentile`` keeps a count per distinct value, and both measures take
    few distinct values however large the fleet, so the single final task
    stays small.
    """
    q = F.percentile(F.col("total_trips").cast("double"), [0.25, 0.5, 0.75])
    return stats.groupBy(*by).agg(q.alias("q"), F.percentile(F.col("unique_stations").cast("double"), 0.75).alias("s75")).select(
        *by,
        F.col("q")[0].alias("trips_p25"), F.col("q")[1].alias("trips_p50"), F.col("q")[2].alias("trips_p75"),
        F.col("s75").alias("stations_p75"),
    )


def threshold_struct(stats: DataFrame) -> Column:
    """The fleet thresholds as one scalar subquery (a struct constant)."""
    th = usage_thresholds(stats)
    return th.select(F.struct(*th.columns).alias("t")).scalar()


def category_of(total_trips: Column, th: Column) -> Column:
    """Load tier by strict comparison with the quartiles; ties fall lower."""
    return (F.when(total_trips > th["trips_p75"], F.lit(labels.PREMIUM))
            .when(total_trips > th["trips_p50"], F.lit(labels.STANDARD))
            .when(total_trips > th["trips_p25"], F.lit(labels.ECONOMY))
            .otherwise(F.lit(labels.LOW_USE)))


def flavor_of(avg_duration: Column, unique_stations: Column, subscriber_ratio: Column, th: Column) -> Column:
    """First match of: long trips, wide station spread, mostly subscribers; else mixed."""
    return (F.when(avg_duration > F.lit(1800.0), F.lit(labels.LONG_TRIPS))
            .when(unique_stations > th["stations_p75"], F.lit(labels.INTER_STATION))
            .when(subscriber_ratio > F.lit(0.7), F.lit(labels.SUBSCRIPTION))
            .otherwise(F.lit(labels.MIXED)))


def classify_bikes(stats: DataFrame) -> DataFrame:
    """Every bike with its usage statistics, load tier and usage flavor."""
    th = threshold_struct(stats)
    return stats.select(
        "*",
        category_of(F.col("total_trips"), th).alias("category"),
        flavor_of(F.col("avg_duration"), F.col("unique_stations"), F.col("subscriber_ratio"), th).alias("flavor"),
    )


def segment_counts(classes: DataFrame) -> DataFrame:
    """Bikes per load tier and per usage flavor, in one pass over the bikes."""
    pairs = F.array(
        F.struct(F.lit("category").alias("segment_kind"), F.col("category").alias("segment")),
        F.struct(F.lit("flavor").alias("segment_kind"), F.col("flavor").alias("segment")),
    )
    return (classes.select(F.inline(pairs)).groupBy("segment_kind", "segment")
            .agg(F.count(F.lit(1)).alias("bikes")))


def with_class(rollup: DataFrame) -> DataFrame:
    """The bike rollup with each bike's load tier and usage flavor."""
    th = threshold_struct(bike_usage_stats(rollup))
    return rollup.select(
        "*",
        category_of(F.col("n"), th).alias("category"),
        flavor_of(round2(F.col("mean_duration")), F.col("unique_stations"),
                  round2(F.col("subscriber_trips") / F.col("n")), th).alias("flavor"),
    )


def classes_of_next_year(rollup: DataFrame) -> DataFrame:
    """The tier and flavor that each bike takes from one ``year`` into the next.

    ``rollup`` has a row per year and bike. Thresholds span the bikes of one year; they
    are one row per year, joined to that year's bikes.
    """
    stats = rollup.select("year", *usage_columns())
    thresholds = usage_thresholds(stats, by=["year"])
    th = F.struct(*[c for c in thresholds.columns if c != "year"])
    return stats.join(F.broadcast(thresholds), "year").select(
        (F.col("year") + 1).alias("year"), "bikeid",
        category_of(F.col("total_trips"), th).alias("category"),
        flavor_of(F.col("avg_duration"), F.col("unique_stations"), F.col("subscriber_ratio"), th).alias("flavor"))


def attach_bike_class(bikes: DataFrame, classes: DataFrame, key: str = "bikeid", by: Sequence[str] = ()) -> DataFrame:
    """Left lookup of each bike's tier and flavor, also by the columns ``by``; a bike
    without a class is labelled unknown for both."""
    c = classes.select(*by, F.col("bikeid").alias(key), "category", "flavor")
    return bikes.join(c, [*by, key], "left").withColumns({
        "category": F.coalesce(F.col("category"), F.lit(labels.UNKNOWN_CLASS)),
        "flavor": F.coalesce(F.col("flavor"), F.lit(labels.UNKNOWN_CLASS)),
    })


# A gap between consecutive trips of a bike longer than this counts as a long idle spell.
LONG_IDLE_DAYS = 30


def bike_idle_gaps(trips: DataFrame, long_idle_days: int = LONG_IDLE_DAYS) -> DataFrame:
    """Per bike: trips, the longest time between consecutive trip starts (days)
    and how many such gaps exceed ``long_idle_days``.

    Trips are cut by bike and calendar month: gaps within a month come from a
    window over it, gaps between months from each month's first and last start.
    So a busy bike's trips are spread over many tasks.
    """
    data = trips.where(F.col("bikeid").isNotNull()).select("bikeid", "starttime", month_number("starttime").alias("month"))
    inside = Window.partitionBy("bikeid", "month").orderBy("starttime")
    long_gap = F.lit(long_idle_days * 86_400 * 1_000_000)
    months = (data.withColumn("gap", micros_between(F.lag("starttime").over(inside), F.col("starttime")))
              .groupBy("bikeid", "month")
              .agg(F.count(F.lit(1)).alias("n"), F.max("gap").alias("longest"), F.count_if(F.col("gap") > long_gap).alias("long"),
                   F.min("starttime").alias("first"), F.max("starttime").alias("last")))
    across = Window.partitionBy("bikeid").orderBy("month")
    return (months.withColumn("gap", micros_between(F.lag("last").over(across), F.col("first")))
            .groupBy("bikeid")
            .agg(F.sum("n").alias("trips"),
                 (F.greatest(F.max("longest"), F.max("gap")) / F.lit(86_400_000_000.0)).alias("longest_gap_days"),
                 (F.sum("long") + F.count_if(F.col("gap") > long_gap)).alias("long_gaps")))


def month_number(ts: str) -> Column:
    """Calendar months since year 0, to cut a bike's history into pieces."""
    return F.year(ts) * 12 + F.month(ts)


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Per station: how often a bike stayed there until its next trip, was taken
    away before it, or was brought in for it.

    Rows with equal ``trip_id`` are one trip. As in :func:`bike_idle_gaps`, a bike's
    trips are cut by month, and months are joined at their first and last trip.
    """
    once = trips.where(F.col("bikeid").isNotNull()).select(
        "trip_id", "bikeid", "starttime", "from_station_id", "to_station_id").dropDuplicates(["trip_id"])
    data = once.withColumn("month", month_number("starttime"))
    order = F.struct("starttime", "trip_id")
    inside = Window.partitionBy("bikeid", "month").orderBy("starttime", "trip_id")
    within = data.select(F.lag("to_station_id").over(inside).alias("left_at"), F.col("from_station_id").alias("found_at"))
    months = data.groupBy("bikeid", "month").agg(F.min_by("from_station_id", order).alias("found_at"),
                                                 F.max_by("to_station_id", order).alias("last_to"))
    across = Window.partitionBy("bikeid").orderBy("month")
    between = months.select(F.lag("last_to").over(across).alias("left_at"), "found_at")
    moves = within.unionByName(between).where(F.col("left_at").isNotNull()).groupBy("left_at", "found_at").agg(
        F.count(F.lit(1)).alias("n"))
    zero, stayed = F.lit(0).cast("long"), F.col("left_at") == F.col("found_at")
    events = F.array(
        F.struct(F.col("left_at").alias("station_id"), F.when(stayed, F.col("n")).otherwise(zero).alias("stayed"),
                 F.when(stayed, zero).otherwise(F.col("n")).alias("removed"), zero.alias("delivered")),
        F.struct(F.col("found_at").alias("station_id"), zero.alias("stayed"), zero.alias("removed"),
                 F.when(stayed, zero).otherwise(F.col("n")).alias("delivered")))
    return moves.select(F.inline(events)).groupBy("station_id").agg(
        *[F.sum(c).alias(c) for c in ("stayed", "removed", "delivered")])


#: Seconds of a tariff's duration step.
TARIFF_STEP = 1800


def fare_tier_histogram(trips: DataFrame) -> DataFrame:
    """Trips and fare revenue per fee era, rider type and 30-minute duration block (upper end included)."""
    era = F.when(F.year("starttime").between(*EARLY_FEE_YEARS), F.lit("2013-2015")).otherwise(F.lit("2016-2019"))
    block = F.greatest(F.ceil(F.col("tripduration") / TARIFF_STEP), F.lit(1)).cast("long")
    return priced_trips(trips).groupBy(era.alias("era"), "usertype", block.alias("block")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_revenue").alias("trip_revenue"))
