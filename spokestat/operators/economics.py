"""Per-bike unit economics: revenue, costs, profit and ratios of every bike.

The per-bike table is one projection over the bike rollup of
:mod:`spokestat.operators.fleet`: tier and flavor come from the fleet
thresholds (a scalar subquery), category terms are literal map lookups, and
every ratio is guarded so a zero divisor gives 0 instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokestat.functions import labels
from spokestat.functions.calendar import MICROS_PER_DAY, micros_between, whole_days_between
from spokestat.functions.numeric import ratio_or_zero
from spokestat.operators import fleet

# Mean purchase price of one bike: midpoint of the cheapest and dearest model.
AVERAGE_BIKE_PRICE = (210.00 + 899.99) / 2


@dataclass(frozen=True)
class CategoryTerms:
    """Price, service life and maintenance rate of a bike in each load tier."""

    average_price: float = AVERAGE_BIKE_PRICE
    # tier: (price multiplier, lifespan in years, maintenance per trip)
    premium: tuple[float, float, float] = (1.2, 1.5, 0.20)
    standard: tuple[float, float, float] = (1.0, 2.0, 0.15)
    economy: tuple[float, float, float] = (0.8, 3.0, 0.10)
    low_use: tuple[float, float, float] = (0.6, 3.0, 0.10)
    unknown: tuple[float, float, float] = (1.0, 3.0, 0.10)
    # monthly insurance and storage per bike, and marketing share of revenue
    insurance_per_month: float = 5.0
    storage_per_month: float = 3.0
    marketing_share: float = 0.10
    days_per_year: float = 365.25
    days_per_month: float = 30.0
    # subscription fees: yearly in the early era, monthly in the late era
    yearly_fee: float = 75.0
    monthly_fee: float = 9.95

    def by_label(self) -> dict[str, tuple[float, float, float]]:
        return {labels.PREMIUM: self.premium, labels.STANDARD: self.standard,
                labels.ECONOMY: self.economy, labels.LOW_USE: self.low_use}


DEFAULT_TERMS = CategoryTerms()


def _lookup(category: Column, terms: CategoryTerms, index: int) -> Column:
    """Per-tier term by literal map lookup; an unknown tier gets the default."""
    pairs = []
    for label, values in terms.by_label().items():
        value = values[index] * terms.average_price if index == 0 else values[index]
        pairs += [F.lit(label), F.lit(float(value))]
    default = terms.unknown[index] * terms.average_price if index == 0 else terms.unknown[index]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), category), F.lit(float(default)))


def bike_price(category: Column, terms: CategoryTerms = DEFAULT_TERMS) -> Column:
    return _lookup(category, terms, 0)


def bike_lifespan(category: Column, terms: CategoryTerms = DEFAULT_TERMS) -> Column:
    return _lookup(category, terms, 1)


def maintenance_rate(category: Column, terms: CategoryTerms = DEFAULT_TERMS) -> Column:
    return _lookup(category, terms, 2)


def active_days() -> Column:
    """Whole 24-hour spans from a bike's first to last start, plus one."""
    return whole_days_between("first_start", "last_start") + 1


def subscription_revenue(terms: CategoryTerms = DEFAULT_TERMS) -> Column:
    """Fees allocated to a bike by its share of subscriber trips in each era:
    yearly fee x distinct early years x early share + monthly fee x distinct
    late months x late share."""
    n = F.col("n")
    early = F.lit(terms.yearly_fee) * F.col("early_years") * ratio_or_zero(F.col("early_trips"), n)
    late = F.lit(terms.monthly_fee) * F.col("late_months") * ratio_or_zero(F.col("late_trips"), n)
    return F.lit(0.0) + early + late


def bike_activity(rollup: DataFrame) -> DataFrame:
    """Trips, first and last start, active days and fare revenue per bike."""
    return rollup.select(
        "bikeid", F.col("n").alias("trips"), "first_start", "last_start",
        active_days().alias("active_days"),
        (F.col("fare_cents") / F.lit(100.0)).alias("trip_revenue"),
    )


def subscription_revenue_table(rollup: DataFrame, terms: CategoryTerms = DEFAULT_TERMS) -> DataFrame:
    """Per bike: subscriber trips and distinct fee periods of each era, and the allocated fees."""
    return rollup.select("bikeid", "early_trips", "late_trips", "early_years", "late_months",
                         subscription_revenue(terms).alias("subscription_revenue"))


ECONOMICS_COLUMNS = [
    "bike_id", "category", "flavor", "total_trips", "active_days", "bike_price", "bike_lifespan",
    "trip_revenue", "subscription_revenue", "total_revenue", "depreciation_cost", "maintenance_cost",
    "insurance_cost", "storage_cost", "marketing_cost", "total_costs", "profit", "profit_margin",
    "roi_percent", "trips_per_day", "revenue_per_trip",
]


def attach_category_terms(bikes: DataFrame, terms: CategoryTerms = DEFAULT_TERMS) -> DataFrame:
    """Add each bike's price, service life and maintenance rate from its tier
    (literal map lookups; an unknown tier gets the default terms)."""
    cat = F.col("category")
    return bikes.withColumns({"bike_price": bike_price(cat, terms), "bike_lifespan": bike_lifespan(cat, terms),
                              "rate": maintenance_rate(cat, terms)})


def bike_costs(bikes: DataFrame, terms: CategoryTerms = DEFAULT_TERMS) -> DataFrame:
    """Add the five cost lines and their total.

    ``bikes`` carries ``total_trips``, ``active_days``, ``bike_price``,
    ``bike_lifespan``, ``rate`` and ``total_revenue``. Depreciation runs over
    the active days and is not capped at the price.
    """
    c = F.col
    out = bikes.withColumns({
        "depreciation_cost": (c("bike_price") / c("bike_lifespan")) * (c("active_days") / F.lit(terms.days_per_year)),
        "maintenance_cost": c("total_trips") * c("rate"),
        "insurance_cost": F.lit(terms.insurance_per_month) * (c("active_days") / F.lit(terms.days_per_month)),
        "storage_cost": F.lit(terms.storage_per_month) * (c("active_days") / F.lit(terms.days_per_month)),
        "marketing_cost": c("total_revenue") * F.lit(terms.marketing_share),
    })
    return out.withColumn("total_costs", c("depreciation_cost") + c("maintenance_cost") + c("insurance_cost")
                          + c("storage_cost") + c("marketing_cost"))


def economics_from_classes(bikes: DataFrame, terms: CategoryTerms = DEFAULT_TERMS, keep: Sequence[str] = ()) -> DataFrame:
    """Profit and loss of each bike from its rollup row and its class.

    ``bikes`` carries the rollup columns plus ``category`` and ``flavor``; the columns
    ``keep`` come first in the result.
    """
    revenue = bikes.select(
        *keep,
        F.col("bikeid").alias("bike_id"), "category", "flavor",
        F.col("n").alias("total_trips"), active_days().alias("active_days"),
        (F.col("fare_cents") / F.lit(100.0)).alias("trip_revenue"),
        subscription_revenue(terms).alias("subscription_revenue"),
    ).withColumn("total_revenue", F.col("trip_revenue") + F.col("subscription_revenue"))
    c = F.col
    costed = bike_costs(attach_category_terms(revenue, terms), terms)
    return costed.withColumn("profit", c("total_revenue") - c("total_costs")).withColumns({
        "profit_margin": ratio_or_zero(c("profit"), c("total_revenue")) * F.lit(100.0),
        "roi_percent": ratio_or_zero(c("profit"), c("bike_price")) * F.lit(100.0),
        "trips_per_day": ratio_or_zero(c("total_trips").cast("double"), c("active_days")),
        "revenue_per_trip": ratio_or_zero(c("total_revenue"), c("total_trips")),
    }).select(*keep, *ECONOMICS_COLUMNS)


def bike_economics(rollup: DataFrame, terms: CategoryTerms = DEFAULT_TERMS) -> DataFrame:
    """The per-bike economics table: classify every bike, then price its year."""
    return economics_from_classes(fleet.with_class(rollup), terms)


def yearly_bike_economics(rollup: DataFrame, terms: CategoryTerms = DEFAULT_TERMS) -> DataFrame:
    """Profit and loss of each bike in each year, under the tier it earned the year before.

    ``rollup`` has a row per ``year`` and bike. A bike without trips in the year before
    has no known tier and gets the default terms.
    """
    bikes = fleet.attach_bike_class(rollup, fleet.classes_of_next_year(rollup), by=["year"])
    return economics_from_classes(bikes, terms, keep=["year"])


#: A bike that has not started a trip for so long before the fleet's latest start is out of service.
RETIRED_AFTER_DAYS = 90


def bike_service_life(rollup: DataFrame, retired_after_days: int = RETIRED_AFTER_DAYS) -> DataFrame:
    """Share of each load tier's bikes that stay in service for so many active days (Kaplan-Meier).

    Bikes still in service have lived at least their active days, so they count among
    those at risk up to then, but not as retired. The windows run over one row per
    tier and number of days, which no fleet size increases beyond the days recorded.
    """
    latest = rollup.agg(F.max("last_start")).scalar()
    retired = micros_between(F.col("last_start"), latest) > F.lit(retired_after_days * MICROS_PER_DAY)
    lives = (fleet.with_class(rollup).select("category", active_days().alias("active_days"), retired.alias("is_retired"))
             .groupBy("category", "active_days")
             .agg(F.count(F.lit(1)).alias("bikes"), F.count_if("is_retired").alias("retired")))
    tier = Window.partitionBy("category")
    at_risk = F.sum("bikes").over(tier.orderBy(F.desc("active_days")))
    survival = F.product(1 - F.col("retired") / F.col("at_risk")).over(tier.orderBy("active_days"))
    return lives.withColumn("at_risk", at_risk).select(
        "category", "active_days", "at_risk", "retired", (F.col("bikes") - F.col("retired")).alias("in_service"), survival.alias("survival"))
