"""Fleet insights over the per-bike economics table.

All inputs here are per-bike rows (one per bike, fleet-sized, far smaller
than the trips). Summaries group by load tier, a handful of keys, so they
aggregate map-side. Fleet-wide constants (extremes, totals, means) are scalar
subqueries or single-row aggregates rather than joins, and small fixed
domains (tiers x metrics, waterfall steps) are built from literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.functions import calendar as cal
from spokestat.functions import fares, labels
from spokestat.functions.numeric import percent, round2
from spokestat.operators.demand import literal_rows
from spokestat.operators.percentiles import exact_percentiles

NUMERIC_MEASURES = [
    "total_trips", "active_days", "bike_price", "bike_lifespan", "trip_revenue", "subscription_revenue",
    "total_revenue", "depreciation_cost", "maintenance_cost", "insurance_cost", "storage_cost",
    "marketing_cost", "total_costs", "profit", "profit_margin", "roi_percent", "trips_per_day",
    "revenue_per_trip",
]

CORRELATION_MEASURES = ["total_trips", "bike_price", "total_revenue", "total_costs",
                        "profit", "profit_margin", "roi_percent", "trips_per_day"]

SCORE_METRICS = ["profit", "roi_percent", "trips_per_day", "revenue_per_trip", "profit_margin"]


def category_summary(econ: DataFrame) -> DataFrame:
    """Per tier: bikes, mean, median and total profit, mean margin, ROI and load.

    The median is the distributed exact percentile (a tier is a quarter of
    the fleet, and profits are nearly all distinct); it joins the other
    measures on the tier key, one row per tier on each side.
    """
    medians = exact_percentiles(econ, ["category"], "profit", [0.5], ["median"])
    return (econ.groupBy("category").agg(
        F.count(F.lit(1)).alias("count"),
        round2(F.avg("profit")).alias("avg_profit"),
        round2(F.sum("profit")).alias("total_profit"),
        round2(F.avg("profit_margin")).alias("avg_margin"),
        round2(F.avg("roi_percent")).alias("avg_roi"),
        round2(F.avg("trips_per_day")).alias("avg_trips_per_day"),
    ).join(medians, "category", "left").select(
        "category", "count", "avg_profit", round2(F.col("median")).alias("median_profit"), "total_profit",
        "avg_margin", "avg_roi", "avg_trips_per_day",
    ).orderBy("category"))


def category_flavor_summary(econ: DataFrame) -> DataFrame:
    """Bikes and total profit per tier and flavor."""
    return econ.groupBy("category", "flavor").agg(
        F.count(F.lit(1)).alias("bikes"), F.sum("profit").alias("total_profit"))


def category_share(econ: DataFrame) -> DataFrame:
    """Per tier: bikes, mean profit, mean ROI and percent of the fleet."""
    fleet_size = econ.select(F.count(F.lit(1))).scalar()
    return econ.groupBy("category").agg(
        F.count(F.lit(1)).alias("bikes"),
        F.avg("profit").alias("avg_profit"),
        F.avg("roi_percent").alias("avg_roi"),
    ).withColumn("fleet_pct", percent(F.col("bikes"), fleet_size))


def fleet_totals(econ: DataFrame) -> DataFrame:
    """Investment, profit, ROI as a ratio of sums, and profitable bikes."""
    n = F.count(F.lit(1))
    prof = F.count_if(F.col("profit") > 0)
    return econ.agg(
        n.alias("bikes"),
        F.sum("bike_price").alias("total_investment"),
        F.sum("profit").alias("total_profit"),
        percent(F.sum("profit"), F.sum("bike_price")).alias("fleet_roi_pct"),
        prof.alias("profitable_bikes"),
        percent(prof, n).alias("profitable_pct"),
    )


def profitable_bikes(econ: DataFrame) -> DataFrame:
    """Bikes whose profit is positive (a profit of exactly 0 is excluded)."""
    return econ.where(F.col("profit") > 0).select("bike_id", "category", "flavor", "profit", "roi_percent")


def bike_roi_points(econ: DataFrame) -> DataFrame:
    """Trips, ROI and a 0-based tier code (labels present, in code point order)."""
    present = econ.select(F.array_sort(F.collect_set("category"))).scalar()
    return econ.select("bike_id", "total_trips", "roi_percent",
                       (F.array_position(present, F.col("category")) - 1).cast("int").alias("category_code"))


def metric_correlations(econ: DataFrame, measures: list[str] = CORRELATION_MEASURES) -> DataFrame:
    """Pearson correlation of every ordered pair of measures across bikes.

    One aggregate computes every pair's covariance and every measure's
    standard deviation; a zero variance or fewer than two bikes gives NULL.
    """
    aggs = []
    for i, a in enumerate(measures):
        aggs.append(F.stddev_samp(F.col(a).cast("double")).alias(f"sd_{i}"))
        for j in range(i + 1, len(measures)):
            aggs.append(F.covar_samp(F.col(a).cast("double"), F.col(measures[j]).cast("double")).alias(f"cv_{i}_{j}"))
    one = econ.agg(*aggs)
    cells = []
    for i, a in enumerate(measures):
        for j, b in enumerate(measures):
            sd_a, sd_b = F.col(f"sd_{i}"), F.col(f"sd_{j}")
            if i == j:
                value = F.when(sd_a > 0, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                value = F.when((sd_a > 0) & (sd_b > 0), F.col(f"cv_{lo}_{hi}") / (sd_a * sd_b))
            cells.append(F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"),
                                  value.cast("double").alias("correlation")))
    return one.select(F.inline(F.array(*cells)))


def profit_distribution(econ: DataFrame) -> DataFrame:
    """Box-plot statistics of profit per tier: quartiles, whiskers, outliers.

    Quartiles are exact and interpolated, computed without gathering a tier
    in one task (:mod:`spokestat.operators.percentiles`). They are broadcast
    back to the bikes (one row per tier) to find the whiskers and count
    outliers in a second aggregation.
    """
    quart = exact_percentiles(econ, ["category"], "profit", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi = F.col("q3") + F.lit(1.5) * F.col("iqr")
    p = F.col("profit")
    return (econ.select("category", "profit").join(F.broadcast(quart), "category")
            .groupBy("category", "q1", "median", "q3", "iqr")
            .agg(F.min(F.when(p >= lo, p)).alias("lower_whisker"),
                 F.max(F.when(p <= hi, p)).alias("upper_whisker"),
                 F.count_if((p < lo) | (p > hi)).alias("outliers")))


def average_bike(econ: DataFrame) -> DataFrame:
    """Fleet mean of every numeric per-bike measure (the bike key is not averaged)."""
    return econ.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in NUMERIC_MEASURES])


def category_scores(econ: DataFrame, tiers: list[str] | None = None,
                    metrics: list[str] = SCORE_METRICS) -> DataFrame:
    """Min-max scores of the top tiers: (tier mean - fleet min) / (fleet max - fleet min).

    A metric with no spread scores 0.5; a tier without bikes scores NULL. The
    fleet extremes are one scalar subquery; the tier x metric domain is literal.
    """
    tiers = tiers or labels.CATEGORIES[:3]
    ext = econ.select(F.struct(*[F.min(m).alias(f"min_{m}") for m in metrics],
                               *[F.max(m).alias(f"max_{m}") for m in metrics])).scalar()
    # placeholder rows (NULL metrics) keep every tier as a group, without a join
    domain = literal_rows(econ, "category", tiers)
    rows = econ.where(F.col("category").isin(*tiers)).select("category", *metrics)
    wide = rows.unionByName(domain, allowMissingColumns=True).groupBy("category").agg(
        *[F.avg(m).alias(m) for m in metrics])
    cells = []
    for m in metrics:
        lo, hi = ext[f"min_{m}"], ext[f"max_{m}"]
        score = F.when(F.col(m).isNull(), F.lit(None)).when(hi > lo, (F.col(m) - lo) / (hi - lo)).otherwise(F.lit(0.5))
        cells.append(F.struct(F.lit(m).alias("metric"), score.cast("double").alias("score")))
    return wide.select("category", F.inline(F.array(*cells)))


def cost_waterfall(avg: DataFrame) -> DataFrame:
    """Nine steps from the average bike's price through revenues and costs to profit.

    Steps 2-8 start where the previous steps left the running total; steps 1
    and 9 start at 0. Price and depreciation are both subtracted, so step 8
    ends at profit minus price. Running totals are plain sums inside the one
    average row, then the nine steps are unpacked.
    """
    amounts = [F.lit(float(sign)) * F.col(col) for _, col, sign in labels.WATERFALL_STEPS]
    steps = []
    running = F.lit(0.0)
    last = len(amounts)
    for i, ((label, _, _), amt) in enumerate(zip(labels.WATERFALL_STEPS, amounts), start=1):
        start = F.lit(0.0) if i in (1, last) else running
        steps.append(F.struct(F.lit(i).alias("step"), F.lit(label).alias("label"), amt.alias("amount"),
                              start.alias("bar_start"), (start + amt).alias("bar_end")))
        running = running + amt
    return avg.select(F.inline(F.array(*steps)))


def sensitivity_grid(econ: DataFrame, scenarios: DataFrame,
                     fixed_yearly_cost: float = 12 * (5.0 + 3.0), lifespan_years: float = 2.0) -> DataFrame:
    """Profit and ROI of one average bike under each what-if scenario.

    With ``t`` = mean trips per bike x load factor: profit = mean revenue per
    trip x t - (price / lifespan + t x maintenance rate + yearly insurance and
    storage). The formula sets lifetime revenue against one year of fixed
    cost and leaves out marketing, as the original analysis did.
    """
    means = econ.select(F.struct(F.avg("total_trips").alias("trips"),
                                 F.avg("revenue_per_trip").alias("rpt")).alias("m")).scalar()
    t = means["trips"] * F.col("trips_factor")
    profit = means["rpt"] * t - (F.col("bike_price") / F.lit(lifespan_years)
                                 + t * F.col("maintenance_cost_per_trip") + F.lit(fixed_yearly_cost))
    return scenarios.select(
        "scenario_id", "bike_price", "trips_factor", "maintenance_cost_per_trip",
        profit.alias("profit"),
        F.when(F.col("bike_price") != 0, profit / F.col("bike_price") * F.lit(100.0)).alias("roi"),
    )


def sensitivity_summary(grid: DataFrame) -> DataFrame:
    """Scenario count, mean profit, lowest and highest ROI."""
    return grid.agg(F.count(F.lit(1)).alias("scenarios"), F.avg("profit").alias("avg_profit"),
                    F.min("roi").alias("min_roi"), F.max("roi").alias("max_roi"))


def revenue_structure(econ: DataFrame) -> DataFrame:
    """Fleet revenue from trip fares and from subscriptions, with shares."""
    one = econ.agg(F.sum("trip_revenue").alias("trips"), F.sum("subscription_revenue").alias("subscriptions"))
    total = F.col("trips") + F.col("subscriptions")
    rows = [F.struct(F.lit(k).alias("source"), F.col(k).alias("amount"),
                     F.when(total != 0, F.lit(100.0) * F.col(k) / total).alias("pct"))
            for k in ("trips", "subscriptions")]
    return one.select(F.inline(F.array(*rows)))


COST_COMPONENTS = ["depreciation", "maintenance", "insurance", "storage", "marketing"]


def cost_structure(econ: DataFrame, components: list[str] = COST_COMPONENTS,
                   total_column: str = "total_costs") -> DataFrame:
    """Fleet costs by component, with each component's share of all costs."""
    one = econ.agg(*[F.sum(f"{c}_cost").alias(c) for c in components], F.sum(total_column).alias("total"))
    total = F.col("total")
    rows = [F.struct(F.lit(c).alias("component"), F.col(c).alias("amount"),
                     F.when(total != 0, F.lit(100.0) * F.col(c) / total).alias("pct"))
            for c in components]
    return one.select(F.inline(F.array(*rows)))


def fleet_averages(econ: DataFrame) -> DataFrame:
    """Mean profit per bike, mean per-bike margin and profitable share."""
    return econ.agg(F.avg("profit").alias("avg_profit"), F.avg("profit_margin").alias("avg_margin"),
                    percent(F.count_if(F.col("profit") > 0), F.count(F.lit(1))).alias("profitable_pct"))


def payback_months(econ: DataFrame, days_per_month: float = 30.0) -> DataFrame:
    """Mean months a profitable bike needs to earn back its price:
    price / (profit per month of activity)."""
    monthly = F.col("profit") / (F.col("active_days") / F.lit(days_per_month))
    payback = F.when(F.col("profit") > 0, F.col("bike_price") / monthly)
    return econ.agg(F.count_if(F.col("profit") > 0).alias("profitable_bikes"),
                    F.avg(payback).alias("avg_payback_months"))


def seasonal_revenue(trips: DataFrame, book: fares.TariffBook = fares.DEFAULT_TARIFFS) -> DataFrame:
    """Trips and fare revenue per season, relative to the weakest season.

    One global aggregate of per-season conditional counts and cent sums (one
    scan, a single-row result), unpacked into one row per season with trips.
    """
    cents = fares.revenue_cents(fares.trip_revenue("starttime", "usertype", "tripduration", book))
    pos = cal.season_position("starttime")
    rows = trips.select(pos.alias("p"), cents.alias("c")).agg(*[
        F.struct(F.lit(name).alias("season_ru"), F.count_if(F.col("p") == i).alias("trips"),
                 (F.coalesce(F.sum(F.when(F.col("p") == i, F.col("c"))), F.lit(0)) / F.lit(100.0)).alias("trip_revenue"))
        .alias(f"s{i}") for i, (name, _) in enumerate(labels.SEASONS, start=1)])
    present = F.filter(F.array(*[F.col(f"s{i}") for i in range(1, len(labels.SEASONS) + 1)]), lambda x: x["trips"] > 0)
    weakest = F.array_min(F.transform(present, lambda x: x["trip_revenue"]))
    with_ratio = F.transform(present, lambda x: F.struct(
        x["season_ru"].alias("season_ru"), x["trips"].alias("trips"), x["trip_revenue"].alias("trip_revenue"),
        F.when(weakest != 0, x["trip_revenue"] / weakest).alias("revenue_vs_min")))
    return rows.select(F.inline(with_ratio))


def station_activity(trips: DataFrame, book: fares.TariffBook = fares.DEFAULT_TARIFFS) -> DataFrame:
    """Departures, distinct bikes and fare revenue per origin station number."""
    cents = fares.revenue_cents(fares.trip_revenue("starttime", "usertype", "tripduration", book))
    return (trips.select("from_station_id", "bikeid", cents.alias("cents"))
            .groupBy("from_station_id")
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.count_distinct("bikeid").alias("distinct_bikes"),
                 (F.coalesce(F.sum("cents"), F.lit(0)) / F.lit(100.0)).alias("trip_revenue")))


def revenue_growth_drivers(trips: DataFrame, book: fares.TariffBook = fares.DEFAULT_TARIFFS) -> DataFrame:
    """Each year's change in fare revenue, split into more trips, the new tariff and a different mix.

    The effect of the tariff is what the year's trips earned beyond their fares
    under the tariff of the year before; the mix is what neither it nor the number of trips
    explains. A year needs trips in the year before. Every trip is priced under both
    tariffs in one pass, and fares are summed in whole cents.
    """
    start = F.col("starttime")
    before = fares.base_fare(start - F.expr("INTERVAL '1' YEAR"), "usertype", "tripduration", book) * fares.season_factor(start, book)
    years = trips.groupBy(F.year(start).alias("year")).agg(
        F.count("*").alias("trips"), F.sum(fares.revenue_cents(fares.trip_revenue(book=book))).alias("cents"),
        F.sum(fares.revenue_cents(before)).alias("old_cents"))
    # Each year also stands beside the next one, so the two meet in one group.
    none = F.lit(None).cast("long")
    own = F.struct("year", "trips", "cents", "old_cents", none.alias("last_trips"), none.alias("last_cents"))
    ahead = F.struct((F.col("year") + 1).alias("year"), *[none.alias(c) for c in ("trips", "cents", "old_cents")],
                     F.col("trips").alias("last_trips"), F.col("cents").alias("last_cents"))
    pairs = years.select(F.inline(F.array(own, ahead))).groupBy("year").agg(
        *[F.max(c).alias(c) for c in ("trips", "cents", "old_cents", "last_trips", "last_cents")])
    change = (F.col("cents") - F.col("last_cents")) / 100
    volume = (F.col("trips") - F.col("last_trips")) * (F.col("last_cents") / 100 / F.col("last_trips"))
    tariff = round2((F.col("cents") - F.col("old_cents")) / 100)
    return pairs.where("trips IS NOT NULL AND last_trips IS NOT NULL").select(
        "year", "trips", (F.col("cents") / 100).alias("trip_revenue"), change.alias("revenue_change"),
        volume.alias("volume_effect"), tariff.alias("tariff_effect"), (change - volume - tariff).alias("mix_effect"))
