"""Streams over staged landings equal the batch results, across restarts."""

import os
import shutil

from pyspark.sql import functions as F

from spokestat.operators import cleaning
from spokestat.sources import tables
from spokestat.streaming import rides as streams
from tests.compare import assert_same_rows


def _stage(spark, sf001, landing, name, condition):
    raw = tables.monthly_rides(spark, sf001).where(condition)
    raw.write.mode("overwrite").parquet(os.path.join(landing, name))


def test_streams_survive_restarts_and_relanded_files(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    source = os.path.join(landing, "*", "*.parquet")
    _stage(spark, sf001, landing, "stage1", F.col("source_file") < "2024")
    merged_t, merged_c = os.path.join(scratch, "merged"), os.path.join(scratch, "merged_ck")
    hourly_t, hourly_c = os.path.join(scratch, "hourly"), os.path.join(scratch, "hourly_ck")
    daily_t, daily_c = os.path.join(scratch, "daily"), os.path.join(scratch, "daily_ck")

    def run_all():
        streams.stream_merged_rides(streams.ride_stream(spark, source, max_files_per_trigger=2), merged_t, merged_c)
        streams.stream_hourly_departures(streams.ride_stream(spark, source), hourly_t, hourly_c)
        streams.stream_daily_rides(streams.ride_stream(spark, source), daily_t, daily_c)

    run_all()
    first = streams.read_merged_table(spark, merged_t).count()
    # more files land; the streams resume from their checkpoints
    _stage(spark, sf001, landing, "stage2", F.col("source_file") >= "2024")
    run_all()
    # a rerun with nothing new, and a file landing again under the same path
    stage1 = os.path.join(landing, "stage1")
    victim = sorted(f for f in os.listdir(stage1) if f.endswith(".parquet"))[0]
    shutil.copyfile(os.path.join(stage1, victim), os.path.join(stage1, victim + ".tmp"))
    os.replace(os.path.join(stage1, victim + ".tmp"), os.path.join(stage1, victim))
    run_all()

    batch = cleaning.clean_rides(tables.monthly_rides(spark, sf001))
    streamed = streams.read_merged_table(spark, merged_t)
    assert 0 < first < streamed.count()
    assert_same_rows(streamed.toPandas(), batch.toPandas(), "merged")

    hourly_expected = streams.hourly_partial(batch)
    assert_same_rows(streams.read_hourly_departures(spark, hourly_t).toPandas(), hourly_expected.toPandas(), "hourly")
    daily_expected = batch.groupBy(F.to_date("started_at").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(F.col("member_casual") == "member").alias("member_rides"),
        F.avg("ride_length_seconds").alias("avg_ride_length"))
    assert_same_rows(streams.read_daily_rides(spark, daily_t).toPandas(), daily_expected.toPandas(), "daily")


def test_snapshots_keep_totals_across_restarts(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    source = os.path.join(landing, "*", "*.parquet")
    table, ck = os.path.join(scratch, "daily"), os.path.join(scratch, "daily_ck")
    raw = tables.monthly_rides(spark, sf001)
    for i, cond in enumerate([F.col("source_file") < "2023/202307", F.col("source_file").between("2023/202307", "2024"),
                              F.col("source_file") >= "2024"]):
        raw.where(cond).repartition(3).write.parquet(os.path.join(landing, f"stage{i}"))
        # one file per batch and a snapshot every second batch
        streams.stream_daily_rides(streams.ride_stream(spark, source, max_files_per_trigger=1), table, ck,
                                   snapshot_every=2)
    assert len(os.listdir(os.path.join(table, "snapshots"))) >= 3
    batch = cleaning.clean_rides(raw)
    expected = batch.groupBy(F.to_date("started_at").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(F.col("member_casual") == "member").alias("member_rides"),
        F.avg("ride_length_seconds").alias("avg_ride_length"))
    assert_same_rows(streams.read_daily_rides(spark, table).toPandas(), expected.toPandas(), "snapshots")
    out = os.path.join(scratch, "daily_compacted")
    streams.compact_totals(spark, table, streams.DAILY_KEYS, streams.DAILY_PARTIAL, out)
    assert spark.read.parquet(out).count() == expected.count()


def test_csv_landing_stream(spark, sf001, scratch):
    # ride files land as CSV with a header, one folder per year
    raw = tables.monthly_rides(spark, sf001)
    landing = os.path.join(scratch, "csv_landing")
    for year in ("2023", "2024", "2025"):
        rides = raw.where(F.col("source_file").startswith(year)).drop("source_file")
        rides.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
            .option("ignoreTrailingWhiteSpace", False).option("nullValue", "NA").csv(os.path.join(landing, year))
    table, ck = os.path.join(scratch, "merged"), os.path.join(scratch, "merged_ck")
    streams.stream_merged_rides(streams.ride_stream(spark, os.path.join(landing, "*", "*.csv"), fmt="csv"), table, ck)
    batch = cleaning.clean_rides(raw)
    assert_same_rows(streams.read_merged_table(spark, table).toPandas(), batch.toPandas(), "csv landing")
