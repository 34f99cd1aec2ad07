"""Ingest jobs: the typed legacy extract and the merged 2023-2025 ride table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from spokestat.operators import cleaning
from spokestat.sources import schemas, sinks, versions

# Columns and types of the merged ride table as written.
MERGED_RIDES = StructType(
    [StructField(f.name, TimestampNTZType() if f.name in ("started_at", "ended_at") else f.dataType)
     for f in schemas.MONTHLY_RIDES.fields]
    + [StructField("ride_length_seconds", DoubleType()), StructField("year", StringType())]
)


def quarantine_path(out_dir: str) -> str:
    """Where :func:`load_legacy_trips` sets aside trips without a start time."""
    return f"{out_dir}/load/status=quarantine"


def typed_trips_path(out_dir: str) -> str:
    """Where :func:`load_legacy_trips` writes the typed, usable trips."""
    return f"{out_dir}/load/status=ok"


def load_legacy_trips(trips: DataFrame, out_dir: str) -> DataFrame:
    """Validate the legacy extract, set aside unusable trips, write the typed table.

    ``trips`` must already carry the twelve typed columns
    (:func:`spokestat.sources.tables.read_legacy_trips` checks and casts them).
    Trips without a start time cannot be placed in any calendar analysis; they
    go to the quarantine table. All others, repeats included and nothing
    corrected, go to the typed trip table. Both come from one scan and one
    write, partitioned by status; the typed table is read back and returned,
    so later jobs start from the written table instead of the raw extract.
    """
    spark = trips.sparkSession
    status = F.when(F.col("starttime").isNull(), F.lit("quarantine")).otherwise(F.lit("ok"))
    sinks.write_parquet(trips.withColumn("status", status), f"{out_dir}/load", partition_by=["status"])
    for path in (typed_trips_path(out_dir), quarantine_path(out_dir)):
        if not _exists(spark, path):  # no trip had this status
            spark.createDataFrame([], schemas.LEGACY_TRIPS).write.parquet(path)
    return spark.read.schema(schemas.LEGACY_TRIPS).parquet(typed_trips_path(out_dir))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def merge_monthly_rides(raw: DataFrame, place: str) -> DataFrame:
    """Clean every ride line, tag its folder year and write one merged table.

    The table is CSV with a header, one folder per ``year`` value. It stays at ``place``,
    where a rerun replaces it at once (see :mod:`spokestat.sources.versions`).
    Cleaning is narrow (no shuffle) and the writer partitions by year within each
    task, so the job streams through the files once. Returns the cleaned rides
    themselves, not the CSV read back.
    """
    merged = cleaning.clean_rides(raw)
    versions.replace_version(raw.sparkSession, place, lambda path: sinks.write_csv(
        merged, path, partition_by=["year"], time_format=cleaning.RIDE_TIME_FORMAT))
    return merged.select(*cleaning.MERGED_COLUMNS)


#: Stands for an empty text while a table is read, because CSV readers take both empty and missing fields as missing.
_EMPTY = "\0empty"


def read_merged_rides(spark: SparkSession, place: str) -> DataFrame:
    """The merged ride table that :func:`merge_monthly_rides` wrote last, with every text as it was."""
    path = versions.current_version(spark, place)
    if path is None:
        return spark.createDataFrame([], MERGED_RIDES)
    rides = (spark.read.schema(MERGED_RIDES).option("header", True).option("multiLine", True).option("escape", '"')
             .option("lineSep", "\n").option("emptyValue", _EMPTY).option("timestampNTZFormat", cleaning.RIDE_TIME_FORMAT).csv(path))
    texts = [f.name for f in MERGED_RIDES.fields if f.dataType == StringType()]
    return rides.withColumns({c: F.when(F.col(c) != _EMPTY, F.col(c)).when(F.col(c) == _EMPTY, "") for c in texts}).select(*cleaning.MERGED_COLUMNS)
