"""Trip pricing under the historical tariffs.

A tariff is plain data: a base charge plus an extra charge that depends on the
ride length in minutes. Extras are listed as inclusive upper bounds; past the
last bound the ride pays ``overflow_base`` plus ``overflow_step`` for every
started ``overflow_block`` minutes beyond ``overflow_from``. The fare of a
trip is chosen by era (start year) and rider type, then scaled by the season
factor. The whole tariff is compiled into one ``CASE`` expression, so pricing
runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tariff:
    base: float
    bounds: tuple[tuple[float, float], ...]  # (inclusive upper minutes, extra)
    overflow_from: float
    overflow_base: float
    overflow_step: float
    overflow_block: float = 30.0


@dataclass(frozen=True)
class TariffBook:
    """Tariffs by era and rider type, and the seasonal price factors."""

    early_years: tuple[int, int] = (2013, 2015)
    # 2013-2015: day pass for casual riders, annual pass for members.
    early_customer: Tariff = Tariff(7.0, ((30, 0.0), (60, 2.0), (90, 6.0)), 90, 6.0, 8.0)
    early_other: Tariff = Tariff(0.0, ((30, 0.0), (60, 1.5), (90, 4.5)), 90, 4.5, 6.0)
    # Any other year (2016-2019 in the data): single ride and monthly pass.
    late_customer: Tariff = Tariff(9.95, ((30, 0.0),), 30, 0.0, 3.0)
    late_other: Tariff = Tariff(0.0, ((180, 0.0),), 180, 0.0, 3.0)
    # Season price factors: summer dearer, winter cheaper.
    summer_months: tuple[int, ...] = (6, 7, 8)
    summer_factor: float = 1.2
    winter_months: tuple[int, ...] = (12, 1, 2)
    winter_factor: float = 0.8
    customer_type: str = "Customer"


DEFAULT_TARIFFS = TariffBook()


def _tariff_fare(t: Tariff, minutes: Column) -> Column:
    expr = None
    for upper, extra in t.bounds:
        cond = minutes <= F.lit(float(upper))
        value = F.lit(float(t.base + extra))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    blocks = F.ceil((minutes - F.lit(float(t.overflow_from))) / F.lit(float(t.overflow_block)))
    return expr.otherwise(F.lit(float(t.base + t.overflow_base)) + blocks * F.lit(float(t.overflow_step)))


def season_factor(starttime, book: TariffBook = DEFAULT_TARIFFS) -> Column:
    month = F.month(F.col(starttime) if isinstance(starttime, str) else starttime)
    return (
        F.when(month.isin(*book.summer_months), F.lit(book.summer_factor))
        .when(month.isin(*book.winter_months), F.lit(book.winter_factor))
        .otherwise(F.lit(1.0))
    )


def base_fare(starttime, usertype, tripduration, book: TariffBook = DEFAULT_TARIFFS) -> Column:
    """Fare before the season factor.

    Only the exact value ``Customer`` pays the casual tariff; every other
    rider type, NULL included, pays the member tariff.
    """
    st = F.col(starttime) if isinstance(starttime, str) else starttime
    ut = F.col(usertype) if isinstance(usertype, str) else usertype
    dur = F.col(tripduration) if isinstance(tripduration, str) else tripduration
    minutes = dur / F.lit(60.0)
    year = F.year(st)
    early = year.between(*book.early_years)
    customer = F.coalesce(ut == F.lit(book.customer_type), F.lit(False))
    return (
        F.when(early & customer, _tariff_fare(book.early_customer, minutes))
        .when(early, _tariff_fare(book.early_other, minutes))
        .when(customer, _tariff_fare(book.late_customer, minutes))
        .otherwise(_tariff_fare(book.late_other, minutes))
    )


def trip_revenue(starttime="starttime", usertype="usertype", tripduration="tripduration",
                 book: TariffBook = DEFAULT_TARIFFS) -> Column:
    """Fare of one trip: the era tariff times the season factor."""
    return base_fare(starttime, usertype, tripduration, book) * season_factor(starttime, book)


def revenue_cents(revenue: Column) -> Column:
    """A fare in whole cents. Default fares are whole cents, so sums of cents
    are exact and do not depend on the order in which partitions add up."""
    return F.rint(revenue * F.lit(100.0)).cast("long")
