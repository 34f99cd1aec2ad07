"""The legacy seasonality report: readable trip export plus demand tables.

The report needs six demand tables. Rather than scanning the trips once per
table, the trips are reduced once to a demand cube keyed by (year, month,
weekday, hour): at most a few thousand rows per year of data whatever the
trip volume. The cube is written once to the shared checkpoint folder and
every table is rolled up from it, so the whole report reads the trips twice
(export and cube) however many tables it writes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestat.functions import calendar as cal
from spokestat.functions import labels, rider
from spokestat.functions.numeric import percent, ratio_or_null, round2
from spokestat.operators import demand
from spokestat.session import materialize
from spokestat.sources import sinks


def demand_cube(trips: DataFrame) -> DataFrame:
    """Trips, summed duration, subscriber trips and first/last start per
    (year, month, weekday, hour)."""
    st = F.col("starttime")
    return (trips.select(F.year(st).alias("year"), F.month(st).alias("month"), cal.weekday(st).alias("weekday"),
                         F.hour(st).alias("hour"), st, "tripduration",
                         rider.is_subscriber("usertype").alias("sub"))
            .groupBy("year", "month", "weekday", "hour")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("tripduration").alias("dur"),
                 F.count_if(F.col("sub")).alias("subs"), F.min("starttime").alias("first"),
                 F.max("starttime").alias("last")))


def _measures() -> list[Column]:
    n = F.sum("n")
    return [n.alias("total_trips"), round2(F.sum("dur") / n).alias("avg_duration"),
            round2(percent(F.sum("subs"), n)).alias("subscriber_pct")]


def _names(values: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def _season_of(month: Column) -> Column:
    return cal.season_position_of_month(month)


def summaries_from_cube(cube: DataFrame) -> dict[str, DataFrame]:
    """The six demand tables of the report, rolled up from the cube."""
    seasons = [s for s, _ in labels.SEASONS]
    monthly = cube.groupBy(F.col("month").alias("month_num")).agg(*_measures()).select(
        F.col("month_num").cast("int").alias("month_num"), _names(labels.MONTHS, F.col("month_num")).alias("month_ru"),
        _names(seasons, _season_of(F.col("month_num"))).alias("season_ru"),
        "total_trips", "avg_duration", "subscriber_pct")
    season_agg = cube.groupBy(_season_of(F.col("month")).alias("position")).agg(
        *_measures(), F.min("first").alias("first"), F.max("last").alias("last"))
    days = cal.whole_days_between("first", "last")
    season = season_agg.select(
        _names(seasons, F.col("position")).alias("season_ru"), "total_trips", "avg_duration", "subscriber_pct",
        days.alias("days_in_data"), F.rint(ratio_or_null(F.col("total_trips"), days)).alias("avg_daily_trips"))
    # Placeholder rows (NULL measures) keep every weekday and day part, without a join.
    by_weekday = demand.with_domain(cube, "weekday", list(range(7)))
    wd = F.col("weekday")
    wd_name = F.element_at(F.array(*[F.lit(x) for x in labels.WEEKDAYS]), wd + 1)
    weekday = by_weekday.groupBy("weekday").agg(*_measures()).select(
        wd.cast("int").alias("weekday"), wd_name.alias("day_of_week_ru"), wd.isin(5, 6).alias("is_weekend"),
        "total_trips", "avg_duration", "subscriber_pct")
    parts = demand.with_domain(cube.withColumn("position", cal.day_part_position_of_hour(F.col("hour"))),
                               "position", list(range(1, len(labels.DAY_PARTS) + 1)))
    day_part = parts.groupBy("position").agg(*_measures()).select(
        F.col("position").cast("int").alias("position"),
        _names([name for name, _, _ in labels.DAY_PARTS], F.col("position")).alias("time_period"),
        "total_trips", "avg_duration", "subscriber_pct")
    matrix = by_weekday.groupBy("weekday").agg(
        *[F.coalesce(F.sum(F.when(F.col("hour") == h, F.col("n"))), F.lit(0)).alias(f"h{h:02d}")
          for h in range(24)]).select(
        wd.cast("int").alias("weekday"), wd_name.alias("day_of_week_ru"),
        *[F.col(f"h{h:02d}").cast("long").alias(f"h{h:02d}") for h in range(24)])
    pos = _season_of(F.col("month"))
    year_season = cube.groupBy("year").agg(
        *[F.nullif(F.sum(F.when(pos == i, F.col("n")).otherwise(0)), F.lit(0)).alias(name)
          for i, name in enumerate(seasons, start=1)])
    return {"monthly_summary": monthly, "season_summary": season, "weekday_summary": weekday,
            "day_part_summary": day_part, "weekday_hour_matrix": matrix, "year_season_matrix": year_season}


def seasonality_report(trips: DataFrame, out_dir: str, as_of_year: int = demand.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Write the readable export and every demand table; return the export.

    ``trips`` are legacy trips with a start time. The export is written as
    UTF-8 CSV part files straight from the scan's tasks (no single-file
    funnel); the demand tables come from the written cube.
    """
    readable = demand.readable_trips(trips, as_of_year)
    # The export and the demand tables are independent: write the export as
    # its own Spark job while the cube and its tables are built.
    with ThreadPoolExecutor(max_workers=1) as pool:
        export = pool.submit(sinks.write_csv, readable, f"{out_dir}/readable_trips")
        cube = materialize(demand_cube(trips), "demand_cube")
        sinks.write_tables(summaries_from_cube(cube), out_dir)
        export.result()
    return readable
