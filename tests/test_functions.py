"""Column expressions on hand-built rows: tariff edges, text, bands, calendar keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokestat.functions import calendar as cal
from spokestat.functions import fares, rider
from spokestat.functions.text import duration_text
from spokestat.operators import cleaning

FARE_CASES = [
    # start, user type, seconds, fare after the season factor
    ("2015-04-10 12:00:00", "Customer", 1800, 7.0),
    ("2015-04-10 12:00:00", "Customer", 1801, 9.0),
    ("2015-04-10 12:00:00", "Customer", 3600, 9.0),
    ("2015-04-10 12:00:00", "Customer", 3601, 13.0),
    ("2015-04-10 12:00:00", "Customer", 5400, 13.0),
    ("2015-04-10 12:00:00", "Customer", 5401, 21.0),
    ("2015-04-10 12:00:00", "Customer", 7201, 29.0),
    ("2015-04-10 12:00:00", "Subscriber", 1800, 0.0),
    ("2015-04-10 12:00:00", "Subscriber", 1801, 1.5),
    ("2015-04-10 12:00:00", "Subscriber", 3601, 4.5),
    ("2015-04-10 12:00:00", "Subscriber", 5401, 10.5),
    ("2016-04-10 12:00:00", "Customer", 1800, 9.95),
    ("2016-04-10 12:00:00", "Customer", 1801, 12.95),
    ("2016-04-10 12:00:00", "Customer", 3601, 15.95),
    ("2016-04-10 12:00:00", "Subscriber", 10800, 0.0),
    ("2016-04-10 12:00:00", "Subscriber", 10801, 3.0),
    ("2016-07-10 12:00:00", "Customer", 1800, 11.94),
    ("2015-12-10 12:00:00", None, 1801, 1.2),
    ("2012-01-10 12:00:00", "Customer", 1800, 7.96),
    ("2017-05-10 12:00:00", "Dependent", 20000, 3.0 * 6),
]


def test_fares_at_tier_edges(spark):
    rows = [(dt.datetime.fromisoformat(s), u, float(d)) for s, u, d, _ in FARE_CASES]
    df = spark.createDataFrame(rows, "starttime timestamp_ntz, usertype string, tripduration double")
    got = [r[0] for r in df.select(fares.trip_revenue()).collect()]
    for (case, value) in zip(FARE_CASES, got):
        assert value == pytest.approx(case[3], abs=1e-9), case


def test_fares_never_fall_with_duration(spark):
    df = spark.range(0, 20000, 7).select(
        F.lit(dt.datetime(2014, 7, 1)).cast("timestamp_ntz").alias("starttime"),
        F.lit("Customer").alias("usertype"), F.col("id").cast("double").alias("tripduration"))
    fares_list = [r[0] for r in df.orderBy("tripduration").select(fares.trip_revenue()).collect()]
    assert all(a <= b for a, b in zip(fares_list, fares_list[1:]))


def test_duration_text(spark):
    cases = [(59.9, "59 сек"), (60.0, "1 мин 0 сек"), (3599.0, "59 мин 59 сек"), (3600.0, "1 ч 0 мин"),
             (90061.0, "25 ч 1 мин"), (0.0, "0 сек")]
    df = spark.createDataFrame([(v,) for v, _ in cases], "s double")
    assert [r[0] for r in df.select(duration_text("s")).collect()] == [t for _, t in cases]


def test_age_bands_and_null_birth_year(spark):
    ages = [17, 18, 24, 25, 64, 65, None]
    expected = ["До 18 лет", "18-24 года", "18-24 года", "25-34 года", "55-64 года", "65+ лет", None]
    df = spark.createDataFrame([(None if a is None else float(2025 - a),) for a in ages], "birthyear double")
    got = [r[0] for r in df.select(rider.age_group(rider.rider_age("birthyear", 2025))).collect()]
    assert got == expected


def test_labels_for_unknown_values(spark):
    df = spark.createDataFrame([("Subscriber", "Male"), ("Customer", "Female"), ("Dependent", "other"),
                                (None, None), ("subscriber", " Male")], "u string, g string")
    got = df.select(rider.usertype_label("u"), rider.gender_label("g")).collect()
    assert [tuple(r) for r in got] == [("Подписчик", "Мужской"), ("Клиент", "Женский"), ("Неизвестно", "Не указан"),
                                       ("Неизвестно", "Не указан"), ("Неизвестно", "Не указан")]


def test_day_parts_and_week_keys(spark):
    hours = [4, 5, 11, 12, 16, 17, 21, 22]
    df = spark.createDataFrame([(dt.datetime(2017, 1, 2, h),) for h in hours], "ts timestamp_ntz")
    assert [r[0] for r in df.select(cal.day_part_position("ts")).collect()] == [4, 1, 1, 2, 2, 3, 3, 4]
    days = spark.createDataFrame([(dt.datetime(2017, 1, 1),), (dt.datetime(2017, 1, 2),), (dt.datetime(2018, 12, 31),)],
                                 "ts timestamp_ntz")
    assert [r[0] for r in days.select(cal.year_week("ts")).collect()] == ["2017-W00", "2017-W01", "2018-W53"]


def test_wall_clock_arithmetic_ignores_session_zone(spark):
    # 02:30 on 2017-03-12 does not exist in America/Chicago; the wall clock must not move.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([("2017-03-12 02:30:00.25", "2017-03-13 01:00:00")], "a string, b string")
        df = df.select(cleaning.parse_ride_time("a").alias("a"), cleaning.parse_ride_time("b").alias("b"))
        row = df.select(cal.wall_text("a"), cal.seconds_between("a", "b"), cal.whole_days_between("a", "b"),
                        cal.hour_start("a").cast("string")).first()
        assert tuple(row) == ("2017-03-12 02:30:00", 80999.75, 0, "2017-03-12 02:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_unparseable_ride_time_fails(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00",), ("not a time",)], "t string")
    with pytest.raises(Exception):
        df.select(cleaning.parse_ride_time("t")).collect()


def test_ride_length_edges(spark):
    start = "2024-05-01 10:00:00"
    ends = {-60.0: "2024-05-01 09:59:00", 179.999: "2024-05-01 10:02:59.999", 180.0: "2024-05-01 10:03:00",
            86400.0: "2024-05-02 10:00:00", 86400.001: "2024-05-02 10:00:00.001"}
    rows = [(f"R{i}", "classic_bike", start, end, None, None, None, None, 41.9, -87.6, None, None, "member",
             "2024/202405-tripdata.csv") for i, end in enumerate(ends.values())]
    cols = ("ride_id string, rideable_type string, started_at string, ended_at string, start_station_name string, "
            "start_station_id string, end_station_name string, end_station_id string, start_lat double, "
            "start_lng double, end_lat double, end_lng double, member_casual string, source_file string")
    kept = cleaning.clean_rides(spark.createDataFrame(rows, cols)).collect()
    assert sorted(r.ride_length_seconds for r in kept) == [180.0, 86400.0]
