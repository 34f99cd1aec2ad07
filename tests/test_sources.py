"""Readers and writers: header drift in landed CSV files, schema checks, round trips."""

import os

import pytest
from pyspark.sql import functions as F

from spokestat.plans import ingest
from spokestat.sources import landing, sinks, tables
from spokestat.sources.typed import SchemaError, conform
from spokestat.sources import schemas


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_monthly_files_align_by_name(spark, scratch):
    # made-up ride lines; the 2024 file reorders columns, adds one and uses NA for missing
    _write(os.path.join(scratch, "2023", "202312-tripdata.csv"),
           "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,"
           "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual\n"
           "A1,classic_bike,2023-12-31 23:50:00,2024-01-01 00:10:00,Dock One,101,,,41.9,-87.6,41.9,-87.6,member\n"
           "A1,classic_bike,2023-12-31 23:50:00,2024-01-01 00:10:00,Dock One,101,,,41.9,-87.6,41.9,-87.6,member\n")
    _write(os.path.join(scratch, "2024", "202401-tripdata.csv"),
           "member_casual,ride_id,started_at,ended_at,rideable_type,start_lat,start_lng,end_lat,end_lng,"
           "start_station_name,end_station_name,note\n"
           "casual,B2,2024-01-05 10:00:00.250,2024-01-05 10:30:00,electric_bike,41.8,-87.7,NA,NA,NA,\" Dock, Two\",x\n")
    raw = landing.read_monthly_files(spark, scratch, ["2023", "2024"], extra=["note"])
    rows = {(r.ride_id, r.source_file): r for r in raw.collect()}
    assert raw.count() == 3  # the repeated line is kept
    b = rows[("B2", "2024/202401-tripdata.csv")]
    assert (b.member_casual, b.rideable_type, b.start_station_id, b.end_lat, b.start_station_name) == \
        ("casual", "electric_bike", None, None, None)
    assert b.end_station_name == " Dock, Two" and b.note == "x"
    merged = ingest.merge_monthly_rides(raw.drop("note"), os.path.join(scratch, "out"))
    years = {r.ride_id: r.year for r in merged.collect()}
    assert years == {"A1": "2023", "B2": "2024"}
    again = ingest.merge_monthly_rides(raw.drop("note"), os.path.join(scratch, "out"))
    assert again.count() == 3  # a rerun replaces the table


def test_missing_column_fails_before_reading(spark):
    df = spark.createDataFrame([(1,)], "trip_id long")
    with pytest.raises(SchemaError):
        conform(df, schemas.LEGACY_TRIPS)


def test_uncastable_value_fails(spark):
    df = spark.createDataFrame([("12", "x")], "trip_id string, bikeid string")
    cols = {f.name: f for f in schemas.LEGACY_TRIPS.fields}
    from pyspark.sql.types import StructType
    with pytest.raises(Exception):
        conform(df, StructType([cols["trip_id"], cols["bikeid"]])).collect()


def test_legacy_csv_round_trip(spark, sf001, scratch):
    trips = tables.read_legacy_trips(spark, sf001)
    sinks.write_csv(trips, os.path.join(scratch, "legacy_csv"))
    back = landing.read_legacy_csv(spark, os.path.join(scratch, "legacy_csv"))
    from tests.compare import assert_same_rows
    assert_same_rows(back.toPandas(), trips.toPandas(), "legacy csv")


def test_load_legacy_quarantines_missing_starts(spark, sf001, scratch):
    trips = tables.read_legacy_trips(spark, sf001)
    kept = ingest.load_legacy_trips(trips, scratch)
    quarantined = spark.read.parquet(ingest.quarantine_path(scratch))
    assert kept.count() + quarantined.count() == trips.count()
    assert quarantined.where(F.col("starttime").isNotNull()).count() == 0


def test_whole_numbers_written_as_floats_are_accepted(spark):
    df = spark.createDataFrame([("12.0", "1985.0"), ("7", None)], "trip_id string, birthyear string")
    cols = {f.name: f for f in schemas.LEGACY_TRIPS.fields}
    from pyspark.sql.types import StructType
    out = conform(df, StructType([cols["trip_id"], cols["birthyear"]])).collect()
    assert [(r.trip_id, r.birthyear) for r in out] == [(12, 1985.0), (7, None)]
    with pytest.raises(Exception):
        conform(spark.createDataFrame([("12.5",)], "trip_id string"), StructType([cols["trip_id"]])).collect()
