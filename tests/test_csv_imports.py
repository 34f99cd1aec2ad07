"""Imports of raw CSV files with reordered headers, quoted text and missing-value texts."""

import csv
import os

import pytest
from pyspark.sql.types import StructType

from spokestat import jobs
from spokestat.plans import ingest, sync
from spokestat.sources import landing, schemas, versions

# A ride made up for the test.
RIDE = {"ride_id": "A1", "rideable_type": "classic_bike", "started_at": "2023-01-05 08:00:00", "ended_at": "2023-01-05 08:10:00",
        "start_station_name": ' Pier "A",\nNorth\\ ', "start_station_id": "7", "end_station_name": "", "end_station_id": "NA",
        "start_lat": "41.5", "start_lng": "-87.25", "end_lat": "nan", "end_lng": "-87.5", "member_casual": "member"}


def _write(path, rows, columns):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.DictWriter(out, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


def test_ride_folders(spark, scratch):
    _write(os.path.join(scratch, "2023", "202301-tripdata.csv"), [RIDE], list(RIDE))
    _write(os.path.join(scratch, "2024", "202401-tripdata.csv"), [RIDE], [c for c in reversed(RIDE) if c != "end_station_id"])
    rows = jobs.import_ride_folders(spark, scratch).orderBy("year").collect()
    assert [r.year for r in rows] == ["2023", "2024"]
    for r in rows:
        assert r.start_station_name == RIDE["start_station_name"]
        assert (r.ride_id, r.start_lat, r.ride_length_seconds) == ("A1", 41.5, 600.0)
        assert (r.end_station_name, r.end_station_id, r.end_lat) == (None, None, None)


def test_ride_files_are_parsed_once(spark, scratch):
    path = os.path.join(scratch, "2023", "202301-tripdata.csv")
    _write(path, [RIDE], list(RIDE))
    rides = jobs.import_ride_folders(spark, scratch)
    assert rides.inputFiles() and not [f for f in rides.inputFiles() if f.endswith(".csv")]


def test_legacy_csv(spark, scratch):
    path, columns = os.path.join(scratch, "trips.csv"), schemas.LEGACY_TRIPS.fieldNames()
    trip = dict.fromkeys(columns, "") | {"trip_id": "12.0", "starttime": "2014-03-01 10:00:00.25", "from_station_name": "é \\ ,", "usertype": "None"}
    _write(path, [trip, trip | {"trip_id": "13", "starttime": "NULL"}], columns[::-1])
    (row,) = jobs.import_legacy_csv(spark, path).collect()
    assert (row.trip_id, row.starttime.microsecond, row.from_station_name, row.usertype) == (12, 250_000, "é \\ ,", None)


@pytest.mark.parametrize("ends", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_tasks_share_one_legacy_csv(spark, scratch, ends, quoting):
    # Station names made up for the test; some are longer than the blocks that tasks read.
    names = ['a "b", c', "line\nbreak", '"\n,"\n', "plain", 'x\r\n"', "long\n" * 300, ',"', "é", " \n" + "y" * 2000 + '\n"",\n']
    path, columns = os.path.join(scratch, "trips.csv"), schemas.LEGACY_TRIPS.fieldNames()
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.DictWriter(out, [*columns[::-1], "more\nnames"], restval="", lineterminator=ends, quoting=quoting)
        writer.writeheader()
        writer.writerows({"trip_id": i, "from_station_name": names[i % 9], "usertype": names[i % 7]} for i in range(200))
        out.write(ends)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        trips = landing.read_legacy_csv(spark, path)
        assert trips.rdd.getNumPartitions() > 50
        got = sorted((r.trip_id, r.from_station_name, r.usertype) for r in trips.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i, names[i % 9], names[i % 7]) for i in range(200)]


def test_row_ends_and_quotes_survive_import_and_merge(spark, scratch):
    names = ['say "x", y', " line\r\nbreak\n", "plain", "\\"]
    rows = [RIDE | {"ride_id": f"R{i}", "start_station_name": n, "end_station_name": n} for i, n in enumerate(names)]
    for year, ends in (("2023", "\r\n"), ("2024", "\n")):
        path = os.path.join(scratch, "in", year, f"{year}01-tripdata.csv")
        os.makedirs(os.path.dirname(path))
        with open(path, "w", newline="", encoding="utf-8-sig") as out:
            columns = [c for c in RIDE if c != "end_station_name"] + ["end_station_name"]
            writer = csv.DictWriter(out, columns, lineterminator=ends)
            writer.writeheader()
            writer.writerows(rows)
            out.write(ends)
    first = jobs.import_ride_folders(spark, os.path.join(scratch, "in"))
    assert sorted((r.start_station_name, r.end_station_name, r.year) for r in first.collect()) == sorted((n, n, y) for n in names for y in ("2023", "2024"))
    place = os.path.join(scratch, "merged")
    lines = landing.read_monthly_files(spark, os.path.join(scratch, "in"), ["2023", "2024"])
    for _ in range(2):  # the second run replaces the table
        ingest.merge_monthly_rides(lines, place)
        assert sorted(ingest.read_merged_rides(spark, place).collect()) == sorted(first.collect())
    again = jobs.import_ride_folders(spark, versions.current_version(spark, place))
    assert sorted(again.collect()) == sorted(first.collect())


def test_empty_names_survive_the_merged_table(spark, scratch):
    ride = RIDE | {"start_station_name": "", "end_station_name": None, "start_lat": 41.5, "start_lng": -87.5, "end_lat": None, "end_lng": None}
    raw = spark.createDataFrame([ride | {"source_file": "2023/a.csv"}], tables_schema())
    ingest.merge_monthly_rides(raw, scratch + "/merged")
    (row,) = ingest.read_merged_rides(spark, scratch + "/merged").collect()
    assert (row.start_station_name, row.end_station_name) == ("", None)


def tables_schema():
    return StructType([*schemas.MONTHLY_RIDES.fields, schemas.SOURCE_FILE])


def test_readers_keep_the_version_they_started_with(spark, scratch):
    numbers = spark.range(3)
    versions.replace_version(spark, scratch, numbers.write.parquet)
    old = spark.read.parquet(versions.current_version(spark, scratch))
    with pytest.raises(RuntimeError):
        versions.replace_version(spark, scratch, _fail)
    assert spark.read.parquet(versions.current_version(spark, scratch)).count() == 3
    versions.replace_version(spark, scratch, numbers.where("id = 1").write.parquet)
    assert (old.count(), spark.read.parquet(versions.current_version(spark, scratch)).count()) == (3, 1)


def _fail(path):
    raise RuntimeError("stopped")


def test_synced_table_follows_its_files(spark, scratch):
    root, place = os.path.join(scratch, "in"), os.path.join(scratch, "table")

    def ids():
        return sorted((r.ride_id, r.year) for r in sync.sync_ride_folders(spark, root, place).collect())

    january, february = (os.path.join(root, "2024", f"20240{m}-tripdata.csv") for m in (1, 2))
    _write(january, [RIDE, RIDE | {"ride_id": "A2"}], list(RIDE))
    assert ids() == ids() == [("A1", "2024"), ("A2", "2024")]
    assert len(os.listdir(os.path.join(place, "versions"))) == 1  # nothing changed, so nothing was written
    before = sync.read_synced_rides(spark, place)
    _write(january, [RIDE | {"ride_id": "A3"}], list(RIDE)[::-1])
    _write(february, [RIDE, RIDE], list(RIDE))
    assert ids() == [("A1", "2024"), ("A1", "2024"), ("A3", "2024")]
    assert before.count() == 2
    os.remove(february)
    assert ids() == [("A3", "2024")]
