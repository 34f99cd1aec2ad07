"""Cases that real tables rarely show: empty names, line breaks, missing columns, nothing to set aside."""

import datetime as dt

from pyspark.sql import functions as F

from spokestat import jobs
from spokestat.functions.text import duration_text
from spokestat.plans import ingest
from spokestat.sources import schemas, tables

RIDE = dict(
    ride_id="A1", rideable_type="classic_bike", started_at="2024-05-01 10:00:00", ended_at="2024-05-01 10:20:00",
    start_station_name="", start_station_id="S1", end_station_name='Pier "9",\nNorth', end_station_id="S2",
    start_lat=1.0, start_lng=2.0, end_lat=1.0, end_lng=2.0, member_casual="member", source_file="2024/202405-tripdata.csv",
)


def _rides(spark, *rows):
    fields = [*schemas.MONTHLY_RIDES.fields, schemas.SOURCE_FILE]
    return spark.createDataFrame([tuple(r[f.name] for f in fields) for r in rows], schemas.StructType(fields))


def test_merged_rides_keep_names_as_stored(spark, scratch):
    got = ingest.merge_monthly_rides(_rides(spark, RIDE), f"{scratch}/merged").collect()
    assert [(r.start_station_name, r.end_station_name) for r in got] == [("", 'Pier "9",\nNorth')]


def test_ride_files_may_lack_a_column_in_any_order(spark, scratch):
    rides = _rides(spark, RIDE)
    for first, second in ((rides.drop("end_station_id"), rides), (rides, rides.drop("end_station_id"))):
        root = f"{scratch}/{len(first.columns)}"
        first.coalesce(1).write.parquet(f"{root}/monthly_rides.parquet")
        second.coalesce(1).write.mode("append").parquet(f"{root}/monthly_rides.parquet")
        got = tables.monthly_rides(spark, root).select("end_station_id").collect()
        assert sorted(str(r[0]) for r in got) == ["None", "S2"]


def test_quarantine_exists_without_unusable_trips(spark, scratch, sf0001):
    trips = tables.legacy_trips(spark, sf0001).limit(5)
    assert ingest.load_legacy_trips(trips, f"{scratch}/load").count() == 5
    assert spark.read.parquet(ingest.quarantine_path(f"{scratch}/load")).count() == 0


def test_missing_duration_has_no_text(spark):
    row = spark.range(1).select(duration_text(F.lit(None).cast("double")).alias("t"), duration_text(F.lit(61.0)).alias("u")).first()
    assert (row.t, row.u) == (None, "1 мин 1 сек")


def test_an_earlier_result_stays_readable_after_a_rerun(spark, sf0001):
    first = jobs.load_legacy_trips(spark, sf0001)
    jobs.load_legacy_trips(spark, sf0001)
    assert first.agg(F.max("starttime")).first()[0] > dt.datetime(2013, 1, 1)
