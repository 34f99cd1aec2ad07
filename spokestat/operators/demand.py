"""Legacy demand: enrichment of trips and seasonality summaries.

Input is the legacy trip table restricted to trips with a start time
(``sources.tables.legacy_trips``). Repeated rows count as separate trips, as
in the source extract.

Every summary groups on a handful of calendar keys, so Spark aggregates each
input partition map-side and shuffles only a few rows per task; a hot station
or a hot day cannot overload a reducer. Headline figures (busiest month,
weekday, day part, season) are computed in one global aggregate of
conditional counts: one scan, one single-row result, and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestat.functions import calendar as cal
from spokestat.functions import labels
from spokestat.functions import rider
from spokestat.functions.numeric import percent, ratio_or_null, round2
from spokestat.functions.text import duration_text

DEFAULT_AS_OF_YEAR = 2025


# --- per-trip enrichment ---------------------------------------------------

def trip_calendar_labels(trips: DataFrame) -> DataFrame:
    """Calendar parts and Russian calendar labels of each trip's start."""
    st = F.col("starttime")
    return trips.select(
        "trip_id",
        F.year(st).alias("year"),
        F.month(st).alias("month"),
        F.hour(st).alias("hour"),
        cal.weekday(st).alias("weekday"),
        cal.trip_date(st).alias("trip_date"),
        cal.weekday_name(st).alias("day_of_week_ru"),
        cal.month_name(st).alias("month_ru"),
        cal.day_part(st).alias("time_period"),
        cal.season(st).alias("season_ru"),
        cal.is_weekend(st).alias("is_weekend"),
        cal.year_month(st).alias("year_month"),
        cal.year_week(st).alias("year_week"),
    )


def trip_duration_text(trips: DataFrame) -> DataFrame:
    """Start and stop as text and the recorded duration as readable text."""
    return trips.select(
        "trip_id",
        cal.wall_text("starttime").alias("start_datetime"),
        cal.wall_text("stoptime").alias("stop_datetime"),
        duration_text("tripduration").alias("duration_readable"),
    )


def rider_profile_labels(trips: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """User type, gender, age and age band of each trip's rider."""
    age = rider.rider_age("birthyear", as_of_year)
    return trips.select(
        "trip_id",
        rider.usertype_label("usertype").alias("usertype_ru"),
        rider.gender_label("gender").alias("gender_ru"),
        age.alias("age_years"),
        rider.age_group(age).alias("age_group_ru"),
    )


READABLE_COLUMNS = [
    "trip_id", "start_datetime", "stop_datetime", "duration_readable", "bikeid",
    "from_station_name", "to_station_name", "from_station_id", "to_station_id",
    "usertype_ru", "gender_ru", "age_years", "age_group_ru", "day_of_week_ru",
    "month_ru", "season_ru", "time_period", "year_month",
]


def readable_trips(trips: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """The readable trip export: one projection, no shuffle."""
    st = F.col("starttime")
    age = rider.rider_age("birthyear", as_of_year)
    return trips.select(
        "trip_id",
        cal.wall_text(st).alias("start_datetime"),
        cal.wall_text("stoptime").alias("stop_datetime"),
        duration_text("tripduration").alias("duration_readable"),
        "bikeid", "from_station_name", "to_station_name", "from_station_id", "to_station_id",
        rider.usertype_label("usertype").alias("usertype_ru"),
        rider.gender_label("gender").alias("gender_ru"),
        age.alias("age_years"),
        rider.age_group(age).alias("age_group_ru"),
        cal.weekday_name(st).alias("day_of_week_ru"),
        cal.month_name(st).alias("month_ru"),
        cal.season(st).alias("season_ru"),
        cal.day_part(st).alias("time_period"),
        cal.year_month(st).alias("year_month"),
    )


def sample_trips(readable: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` readable trips with the smallest trip keys.

    ``orderBy().limit()`` is planned as a top-k: each partition keeps its own
    best ``n`` rows and only those reach the final task. Copies of a trip are
    identical, so the remaining sort keys only make the order total.
    """
    return readable.orderBy(*[F.col(c).asc_nulls_last() for c in READABLE_COLUMNS]).limit(n)


# --- demand measures -------------------------------------------------------

def _core_measures(real: Column | None = None) -> list[Column]:
    """Trips, mean recorded duration and subscriber share of a group.

    A NULL user type stays in the denominator of the share. ``real`` marks
    trip rows (non-NULL) apart from placeholder rows of a complete domain;
    a group with no trips then gets NULL measures.
    """
    n = F.count(F.lit(1)) if real is None else F.nullif(F.count(real), F.lit(0))
    return [
        n.alias("total_trips"),
        round2(F.avg("tripduration")).alias("avg_duration"),
        round2(percent(F.count_if(rider.is_subscriber("usertype")), n)).alias("subscriber_pct"),
    ]


def literal_rows(df: DataFrame, key: str, values: list) -> DataFrame:
    """A one-column table of literal values, built inside the JVM."""
    return df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(key))


def with_domain(df: DataFrame, key: str, values: list[int]) -> DataFrame:
    """``df`` plus one placeholder row per domain value, marked by a NULL ``_real``.

    Aggregating the union keeps every domain value as a group without a join:
    placeholder rows carry NULL measures, which aggregates skip.
    """
    domain = literal_rows(df, key, values)
    return df.withColumn("_real", F.lit(1)).unionByName(domain, allowMissingColumns=True)


def monthly_summary(trips: DataFrame) -> DataFrame:
    """Demand per calendar month, years pooled."""
    agg = (trips.select(F.month("starttime").alias("month_num"), "tripduration", "usertype")
           .groupBy("month_num").agg(*_core_measures()))
    return agg.select(
        F.col("month_num").cast("int").alias("month_num"),
        F.element_at(F.array(*[F.lit(m) for m in labels.MONTHS]), F.col("month_num")).alias("month_ru"),
        F.element_at(F.array(*[F.lit(s) for s, _ in labels.SEASONS]),
                     cal.season_position_of_month(F.col("month_num"))).alias("season_ru"),
        "total_trips", "avg_duration", "subscriber_pct",
    ).orderBy("month_num")


def season_summary(trips: DataFrame) -> DataFrame:
    """Demand per season, with the whole days its trips span (all years,
    off-season time included) and the mean trips per such day."""
    agg = (trips.select(cal.season_position("starttime").alias("position"), "starttime", "tripduration", "usertype")
           .groupBy("position")
           .agg(*_core_measures(), F.min("starttime").alias("first"), F.max("starttime").alias("last")))
    days = cal.whole_days_between("first", "last")
    return agg.select(
        F.element_at(F.array(*[F.lit(s) for s, _ in labels.SEASONS]), F.col("position")).alias("season_ru"),
        "total_trips", "avg_duration", "subscriber_pct",
        days.alias("days_in_data"),
        F.rint(ratio_or_null(F.col("total_trips"), days)).alias("avg_daily_trips"),
        "position",
    ).orderBy(F.desc("total_trips"), "position").drop("position")


def weekday_summary(trips: DataFrame) -> DataFrame:
    """Demand per weekday; all seven weekdays are always present."""
    rows = trips.select(cal.weekday("starttime").alias("weekday"), "tripduration", "usertype")
    agg = with_domain(rows, "weekday", list(range(7))).groupBy("weekday").agg(*_core_measures(F.col("_real")))
    wd = F.col("weekday")
    return agg.select(
        wd.cast("int").alias("weekday"),
        F.element_at(F.array(*[F.lit(x) for x in labels.WEEKDAYS]), wd + 1).alias("day_of_week_ru"),
        wd.isin(5, 6).alias("is_weekend"),
        "total_trips", "avg_duration", "subscriber_pct",
    ).orderBy("weekday")


def day_part_summary(trips: DataFrame) -> DataFrame:
    """Demand per part of the day; all four parts are always present."""
    rows = trips.select(cal.day_part_position("starttime").alias("position"), "tripduration", "usertype")
    parts = list(range(1, len(labels.DAY_PARTS) + 1))
    agg = with_domain(rows, "position", parts).groupBy("position").agg(*_core_measures(F.col("_real")))
    return agg.select(
        F.col("position").cast("int").alias("position"),
        F.element_at(F.array(*[F.lit(name) for name, _, _ in labels.DAY_PARTS]), F.col("position")).alias("time_period"),
        "total_trips", "avg_duration", "subscriber_pct",
    ).orderBy("position")


def age_group_summary(trips: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Demand per rider age band; trips without a birth year form a NULL band."""
    band = rider.age_group(rider.rider_age("birthyear", as_of_year))
    return (trips.select(band.alias("age_group_ru"), "tripduration", "usertype")
            .groupBy("age_group_ru").agg(*_core_measures())
            .orderBy(F.col("age_group_ru").asc_nulls_last()))


def weekday_hour_matrix(trips: DataFrame) -> DataFrame:
    """Trips by weekday (rows) and start hour (columns ``h00``..``h23``).

    One aggregate of 24 conditional counts per weekday: no pivot pass, and a
    weekday or hour without trips shows 0.
    """
    hour = F.col("hour")
    rows = trips.select(cal.weekday("starttime").alias("weekday"), F.hour("starttime").alias("hour"))
    agg = (with_domain(rows, "weekday", list(range(7))).groupBy("weekday")
           .agg(*[F.count_if(hour == h).alias(f"h{h:02d}") for h in range(24)]))
    wd = F.col("weekday")
    return agg.select(
        wd.cast("int").alias("weekday"),
        F.element_at(F.array(*[F.lit(x) for x in labels.WEEKDAYS]), wd + 1).alias("day_of_week_ru"),
        *[F.col(f"h{h:02d}").cast("long").alias(f"h{h:02d}") for h in range(24)],
    ).orderBy("weekday")


def year_season_matrix(trips: DataFrame) -> DataFrame:
    """Trips by calendar year and season; December counts in its own year and
    an empty cell is NULL."""
    pos = F.col("position")
    agg = (trips.select(F.year("starttime").alias("year"), cal.season_position("starttime").alias("position"))
           .groupBy("year")
           .agg(*[F.nullif(F.count_if(pos == i), F.lit(0)).alias(name)
                  for i, (name, _) in enumerate(labels.SEASONS, start=1)]))
    return agg.orderBy("year")


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per calendar day by user type, with the mean recorded duration."""
    ut = F.col("usertype")
    return (trips.select(cal.trip_date("starttime").alias("trip_date"), "usertype", "tripduration")
            .groupBy("trip_date")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(ut == "Subscriber").alias("subscriber_trips"),
                 F.count_if(ut == "Customer").alias("customer_trips"),
                 round2(F.avg("tripduration")).alias("avg_duration")))


def weekly_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per Monday-first calendar week (not ISO)."""
    return (trips.select(cal.year_week("starttime").alias("year_week"), "tripduration")
            .groupBy("year_week")
            .agg(F.count(F.lit(1)).alias("trips"), round2(F.avg("tripduration")).alias("avg_duration")))


def station_pair_counts(trips: DataFrame) -> DataFrame:
    """Trip flows between origin and destination station numbers."""
    return (trips.groupBy("from_station_id", "to_station_id")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("tripduration").alias("avg_duration")))


def dataset_profile(all_trips: DataFrame) -> DataFrame:
    """Size and span of the whole legacy table, NULL starts included.

    Distinct years are few, so they are gathered as a set in the map-side
    partial aggregate; only the bike count needs a distinct aggregation.
    """
    ncols = len(all_trips.columns)
    return all_trips.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.lit(ncols).cast("int").alias("total_columns"),
        F.count_distinct("bikeid").alias("distinct_bikes"),
        F.min("starttime").alias("first_start"),
        F.max("starttime").alias("last_start"),
        F.size(F.collect_set(F.year("starttime"))).cast("int").alias("distinct_years"),
    )


# --- headline figures from conditional counts -----------------------------

def _label_counts(st: Column) -> dict[str, list[tuple[str, Column]]]:
    """For each calendar dimension, (label, count of trips with that label) in calendar order."""
    month, wd, part, season = F.month(st), cal.weekday(st), cal.day_part_position(st), cal.season_position(st)
    return {
        "season": [(name, F.count_if(season == i)) for i, (name, _) in enumerate(labels.SEASONS, start=1)],
        "month": [(name, F.count_if(month == i)) for i, name in enumerate(labels.MONTHS, start=1)],
        "weekday": [(name, F.count_if(wd == i)) for i, name in enumerate(labels.WEEKDAYS)],
        "time_period": [(name, F.count_if(part == i)) for i, (name, _, _) in enumerate(labels.DAY_PARTS, start=1)],
    }


def _ranked(counts: list[tuple[str, Column]]) -> Column:
    """Array of (n, position, label) structs for the labels with trips."""
    arr = F.array(*[F.struct(n.alias("n"), F.lit(i).alias("pos"), F.lit(name).alias("label"))
                    for i, (name, n) in enumerate(counts)])
    return F.filter(arr, lambda x: x["n"] > 0)


def _busiest(ranked: Column) -> Column:
    """Most trips; a tie goes to the earlier label."""
    flipped = F.transform(ranked, lambda x: F.struct(x["n"].alias("n"), (-x["pos"]).alias("pos"), x["label"].alias("label")))
    return F.array_max(flipped)


def _quietest(ranked: Column) -> Column:
    """Fewest trips among labels with trips; a tie goes to the earlier label."""
    return F.array_min(ranked)


def _dimension_counts(trips: DataFrame) -> DataFrame:
    dims = _label_counts(F.col("starttime"))
    cols = []
    for dim, counts in dims.items():
        cols.append(_ranked(counts).alias(dim))
    return trips.agg(*cols)


def activity_extremes(trips: DataFrame) -> DataFrame:
    """Busiest and quietest season, month and weekday, and busiest day part."""
    one = _dimension_counts(trips)
    rows = []
    for dim in ("season", "month", "weekday", "time_period"):
        busy, quiet = _busiest(F.col(dim)), _quietest(F.col(dim))
        keep_quiet = dim != "time_period"
        rows.append(F.struct(
            F.lit(dim).alias("dimension"),
            busy["label"].alias("busiest_label"),
            busy["n"].cast("long").alias("busiest_trips"),
            (quiet["label"] if keep_quiet else F.lit(None).cast("string")).alias("quietest_label"),
            (quiet["n"].cast("long") if keep_quiet else F.lit(None).cast("long")).alias("quietest_trips"),
        ))
    return one.select(F.inline(F.array(*rows)))


def season_peak_ratio(trips: DataFrame) -> DataFrame:
    """Busiest against quietest season, and their trip ratio."""
    seasons = _label_counts(F.col("starttime"))["season"]
    one = trips.agg(_ranked(seasons).alias("s"))
    busy, quiet = _busiest(F.col("s")), _quietest(F.col("s"))
    return one.select(
        busy["label"].alias("busiest_season"),
        busy["n"].cast("long").alias("busiest_trips"),
        quiet["label"].alias("quietest_season"),
        quiet["n"].cast("long").alias("quietest_trips"),
        ratio_or_null(busy["n"], quiet["n"]).alias("peak_ratio"),
    )


def gender_split(trips: DataFrame) -> DataFrame:
    """Male and female share of all trips; other and missing genders stay in
    the denominator, so the two need not total 100."""
    n = F.count(F.lit(1))
    g = F.col("gender")
    return trips.agg(
        round2(percent(F.count_if(g == "Male"), n)).alias("male_pct"),
        round2(percent(F.count_if(g == "Female"), n)).alias("female_pct"),
    )


def trip_kpis(trips: DataFrame) -> DataFrame:
    """Headline figures of the legacy data in one row, from one scan."""
    dims = _label_counts(F.col("starttime"))
    n = F.count(F.lit(1))
    g = F.col("gender")
    one = trips.agg(
        n.alias("total_trips"),
        F.min("starttime").alias("first"),
        F.max("starttime").alias("last"),
        F.avg("tripduration").alias("avg_duration"),
        F.count_if(rider.is_subscriber("usertype")).alias("subs"),
        F.count_if(g == "Male").alias("male"),
        F.count_if(g == "Female").alias("female"),
        _ranked(dims["month"]).alias("month"),
        _ranked(dims["weekday"]).alias("weekday"),
        _ranked(dims["time_period"]).alias("time_period"),
    )
    total = F.col("total_trips")
    return one.select(
        "total_trips",
        F.to_date("first").alias("first_date"),
        F.to_date("last").alias("last_date"),
        _busiest(F.col("month"))["label"].alias("peak_month_ru"),
        _busiest(F.col("weekday"))["label"].alias("peak_weekday_ru"),
        _busiest(F.col("time_period"))["label"].alias("peak_time_period"),
        round2(F.col("avg_duration") / F.lit(60.0)).alias("avg_duration_min"),
        round2(percent(F.col("subs"), total)).alias("subscriber_pct"),
        round2(percent(F.col("male"), total)).alias("male_pct"),
        round2(percent(F.col("female"), total)).alias("female_pct"),
    )


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net inflow per station number and day.

    A departure counts at the origin on the start date, an arrival at the
    destination on the stop date (the start date when the stop is missing).
    Each trip emits its two events and one aggregation sums them, so there is
    no join between a departure and an arrival table.
    """
    arrival_day = F.coalesce(cal.trip_date("stoptime"), cal.trip_date("starttime"))
    events = F.array(
        F.struct(F.col("from_station_id").alias("station_id"), cal.trip_date("starttime").alias("day"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("to_station_id").alias("station_id"), arrival_day.alias("day"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    return (trips.select(F.inline(events)).groupBy("station_id", "day")
            .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
            .withColumn("net_flow", F.col("arrivals") - F.col("departures")))


def bike_monthly_utilisation(trips: DataFrame) -> DataFrame:
    """Per bike and calendar month: trips, ridden seconds and days with a ride."""
    return (trips.where(F.col("bikeid").isNotNull())
            .select("bikeid", cal.year_month("starttime").alias("year_month"), "tripduration",
                    cal.trip_date("starttime").alias("day"))
            .groupBy("bikeid", "year_month")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("tripduration").alias("ride_seconds"),
                 F.count_distinct("day").alias("days_used")))


def station_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Per station and hour of day (all 24): departures, arrivals and mean net inflow per active day.

    A trip without a stop time arrives at its start time. Moves are first counted
    per station, date and hour, so the busiest station is a few thousand rows.
    """
    zero, one = F.lit(0), F.lit(1)
    moves = F.array(
        F.struct(F.col("from_station_id").alias("station_id"), F.col("starttime").alias("at"), one.alias("out"), zero.alias("in")),
        F.struct(F.col("to_station_id").alias("station_id"), F.coalesce("stoptime", "starttime").alias("at"), zero.alias("out"), one.alias("in")))
    hours = trips.select(F.inline(moves)).groupBy("station_id", cal.trip_date("at").alias("date"), F.hour("at").alias("hour")).agg(
        F.sum("out").alias("out"), F.sum("in").alias("in"))
    counts = [F.coalesce(F.sum(F.when(F.col("hour") == h, F.col(c))), F.lit(0)) for h in range(24) for c in ("out", "in")]
    rows = F.array(*[F.struct(F.lit(h).alias("hour"), counts[2 * h].alias("departures"), counts[2 * h + 1].alias("arrivals"))
                     for h in range(24)])
    stations = hours.groupBy("station_id").agg(F.count_distinct("date").alias("active_days"), rows.alias("rows"))
    return stations.select("station_id", "active_days", F.inline("rows")).select(
        "station_id", "hour", "active_days", "departures", "arrivals",
        ((F.col("arrivals") - F.col("departures")) / F.col("active_days")).alias("mean_net_inflow"))
