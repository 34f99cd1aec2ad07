"""Structured Streaming over monthly ride files as they land.

Three streams share one source: ride lines read from a landing location with
the file source, which records every file it has taken in its checkpoint. A
restart resumes from the checkpoint, and a file landing again under a path
already taken is not read twice.

* :func:`stream_merged_rides` appends cleaned rides to a Parquet table
  partitioned by folder year. The file sink commits each micro-batch in its
  own log, so readers see every batch exactly once even after a restart.
* :func:`stream_hourly_departures` and :func:`stream_daily_rides` keep
  running totals. Every ride counts however late it arrives, so no watermark
  may drop rows; instead of keeping unbounded aggregation state, each
  micro-batch is aggregated on its own and written as a partial-total slice
  named by its batch id. A replayed batch overwrites its own slice, so a
  crash and restart neither lose nor double-count rows. Every few batches
  the handler also folds the totals into a snapshot; the current totals are
  the newest snapshot plus the slices after it (:func:`read_totals`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from spokestat.functions import calendar as cal
from spokestat.operators import cleaning
from spokestat.plans.ingest import MERGED_RIDES
from spokestat.sources import landing, schemas

RAW_RIDES = StructType(schemas.MONTHLY_RIDES.fields + [schemas.SOURCE_FILE])

# Version of the on-disk layout of stream tables and progress. It is part of
# every stream folder name, so a new layout never resumes progress that was
# recorded for an older one.
STATE_LAYOUT = "v2"


def ride_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Ride lines from a landing location (a folder or a glob of files).

    CSV landings have one folder per year, from which a ride's year is taken. Each
    file's columns are found by its own header, in any order.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return landing.ride_lines(reader, source) if fmt == "csv" else reader.schema(RAW_RIDES).format(fmt).load(source)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _run(writer, until_done: bool) -> StreamingQuery:
    """Start the stream; with ``until_done`` take everything landed so far and stop."""
    query = writer.trigger(availableNow=True).start() if until_done else writer.start()
    if until_done:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def stream_merged_rides(rides: DataFrame, table: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Append cleaned rides to the merged table, one folder per folder year."""
    writer = (cleaning.clean_rides(rides).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("year").option("path", table))
    return _run(writer, until_done)


def read_merged_table(spark: SparkSession, table: str) -> DataFrame:
    """The streamed merged table, exactly the committed batches."""
    if not _exists(spark, table):
        return spark.createDataFrame([], MERGED_RIDES)
    return spark.read.schema(MERGED_RIDES).parquet(table).select(*cleaning.MERGED_COLUMNS)


# Every this many micro-batches, the totals so far are folded into a snapshot.
SNAPSHOT_EVERY = 50


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def _totals(spark: SparkSession, table: str, keys: list[str], partial_schema: StructType,
            upto: int | None = None) -> DataFrame:
    """Latest snapshot (at or before ``upto``) plus the slices written after it."""
    values = [c for c in partial_schema.fieldNames() if c not in keys]
    # snapshots count only once fully written (their _SUCCESS marker exists)
    snaps = [int(n.split("=", 1)[1]) for n in _list_dirs(spark, f"{table}/snapshots") if n.startswith("upto=")
             and _exists(spark, f"{table}/snapshots/{n}/_SUCCESS") and (upto is None or int(n.split("=", 1)[1]) < upto)]
    base = max(snaps) if snaps else None
    slice_schema = StructType(partial_schema.fields + [StructField("batch_id", LongType())])
    parts = []
    if _exists(spark, f"{table}/slices"):
        slices = spark.read.schema(slice_schema).parquet(f"{table}/slices")
        keep = F.lit(True) if base is None else F.col("batch_id") > base
        if upto is not None:
            keep = keep & (F.col("batch_id") <= upto)
        parts.append(slices.where(keep).select(*partial_schema.fieldNames()))
    if base is not None:
        parts.append(spark.read.schema(partial_schema).parquet(f"{table}/snapshots/upto={base}"))
    if not parts:
        return spark.createDataFrame([], partial_schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def _slices(partial: Callable[[DataFrame], DataFrame], table: str, keys: list[str], partial_schema: StructType,
            snapshot_every: int):
    def write_slice(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partial(batch).write.mode("overwrite").parquet(f"{table}/slices/batch_id={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            snapshot = _totals(spark, table, keys, partial_schema, upto=batch_id)
            snapshot.write.mode("overwrite").parquet(f"{table}/snapshots/upto={batch_id}")
    return write_slice


def _stream_totals(rides: DataFrame, partial: Callable[[DataFrame], DataFrame], table: str, checkpoint: str,
                   until_done: bool, keys: list[str], partial_schema: StructType,
                   snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    handler = _slices(partial, table, keys, partial_schema, snapshot_every)
    writer = (cleaning.clean_rides(rides).writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    return _run(writer, until_done)


def read_totals(spark: SparkSession, table: str, keys: list[str], partial_schema: StructType) -> DataFrame:
    """Current totals: the newest snapshot plus the slices committed after it.

    Only slices newer than the snapshot are read, so a long-running stream
    reads a bounded number of slices however many batches it has run.
    """
    return _totals(spark, table, keys, partial_schema)


def compact_totals(spark: SparkSession, table: str, keys: list[str], partial_schema: StructType,
                   into: str) -> None:
    """Write the current totals of ``table`` as one table at ``into``."""
    read_totals(spark, table, keys, partial_schema).write.mode("overwrite").parquet(into)


# --- hourly departures per start station ----------------------------------

HOURLY_KEYS = ["start_station_id", "hour_start"]
HOURLY_PARTIAL = StructType.fromJson({"type": "struct", "fields": [
    {"name": "start_station_id", "type": "string", "nullable": True, "metadata": {}},
    {"name": "hour_start", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
    {"name": "departures", "type": "long", "nullable": True, "metadata": {}},
    {"name": "member_departures", "type": "long", "nullable": True, "metadata": {}},
]})


def hourly_partial(rides: DataFrame) -> DataFrame:
    """Departures and member departures per start station and hour of one batch."""
    return (rides.where(F.col("start_station_id").isNotNull())
            .groupBy(F.col("start_station_id"), cal.hour_start("started_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.count_if(F.col("member_casual") == "member").alias("member_departures")))


def stream_hourly_departures(rides: DataFrame, table: str, checkpoint: str, until_done: bool = True,
                             snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Keep hourly departure totals per start station in ``table`` as rides land."""
    return _stream_totals(rides, hourly_partial, table, checkpoint, until_done, HOURLY_KEYS, HOURLY_PARTIAL,
                          snapshot_every)


def read_hourly_departures(spark: SparkSession, table: str) -> DataFrame:
    """Current departures and member departures per start station and hour."""
    return read_totals(spark, table, HOURLY_KEYS, HOURLY_PARTIAL)


# --- daily ride totals ------------------------------------------------------

DAILY_KEYS = ["ride_date"]
DAILY_PARTIAL = StructType.fromJson({"type": "struct", "fields": [
    {"name": "ride_date", "type": "date", "nullable": True, "metadata": {}},
    {"name": "rides", "type": "long", "nullable": True, "metadata": {}},
    {"name": "member_rides", "type": "long", "nullable": True, "metadata": {}},
    {"name": "length_micros", "type": "long", "nullable": True, "metadata": {}},
]})


def daily_partial(rides: DataFrame) -> DataFrame:
    """Rides, member rides and total length (exact microseconds) per start date of one batch."""
    micros = F.round(F.col("ride_length_seconds") * F.lit(1_000_000.0)).cast("long")
    return (rides.groupBy(cal.trip_date("started_at").alias("ride_date"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count_if(F.col("member_casual") == "member").alias("member_rides"),
                 F.sum(micros).alias("length_micros")))


def stream_daily_rides(rides: DataFrame, table: str, checkpoint: str, until_done: bool = True,
                       snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Keep daily ride totals in ``table`` as rides land."""
    return _stream_totals(rides, daily_partial, table, checkpoint, until_done, DAILY_KEYS, DAILY_PARTIAL,
                          snapshot_every)


def read_daily_rides(spark: SparkSession, table: str) -> DataFrame:
    """Current rides, member rides and mean ride length per start date."""
    totals = read_totals(spark, table, DAILY_KEYS, DAILY_PARTIAL)
    return totals.select("ride_date", "rides", "member_rides",
                         (F.col("length_micros") / F.col("rides") / F.lit(1_000_000.0)).alias("avg_ride_length"))
