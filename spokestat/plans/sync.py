"""A merged ride table that follows its CSV files as they land, change and go.

The table's place holds the rides of each run in a part of their own and, as the
current version (:mod:`spokestat.sources.versions`), the list of files with the part
that has each one's latest rows. A run reads only files that are new or were written
again, and then publishes a new list. A run that stops before that has changed
nothing for readers, and the next one takes up the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from spokestat.operators import cleaning
from spokestat.plans.ingest import MERGED_RIDES
from spokestat.sources import landing, versions

_TAGS = [StructField("source_path", StringType()), StructField("part", StringType())]
_FILES = StructType([StructField("modified", TimestampType()), StructField("size", LongType()), *_TAGS])


def _files(spark: SparkSession, place: str) -> DataFrame:
    """The files whose rows make up the current table."""
    current = versions.current_version(spark, place)
    return spark.read.schema(_FILES).parquet(current) if current else spark.createDataFrame([], _FILES)


def read_synced_rides(spark: SparkSession, place: str) -> DataFrame:
    """The merged rides of the latest version of each file."""
    if versions.current_version(spark, place) is None:
        return spark.createDataFrame([], MERGED_RIDES)
    rides = spark.read.schema(StructType([*MERGED_RIDES.fields, *_TAGS])).parquet(f"{place}/rides")
    return rides.join(_files(spark, place), ["part", "source_path"], "left_semi").select(*cleaning.MERGED_COLUMNS)


def sync_ride_folders(spark: SparkSession, root: str, place: str) -> DataFrame:
    """Take in what changed among the CSV files under ``root`` since the last run; returns the table.

    A file that was written again replaces its earlier rows, and rows of a deleted file
    go. A file counts as changed if its time or size differs. One run at a time may
    write to ``place``.
    """
    known = _files(spark, place)
    landed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True).load(root)
              .select("path", F.col("_metadata.file_path").alias("source_path"),
                      F.col("_metadata.file_modification_time").alias("modified"), F.col("_metadata.file_size").alias("size")))
    files = landed.join(known, ["source_path", "modified", "size"], "left")
    changed = [r.path for r in files.where("part IS NULL").select("path").collect()]  # names of files, for the reader
    if changed or landed.count() != known.count():
        part = uuid.uuid4().hex
        if changed:
            rides = cleaning.clean_rides(landing.ride_lines(spark.read, changed, keep_path=True), keep=["source_path"])
            rides.write.parquet(f"{place}/rides/part={part}")
        latest = files.select("modified", "size", "source_path", F.coalesce("part", F.lit(part)).alias("part"))
        versions.replace_version(spark, place, latest.coalesce(1).write.parquet)
    return read_synced_rides(spark, place)


def follow_ride_folders(spark: SparkSession, root: str, place: str, checkpoint: str, every: str = "1 minute") -> StreamingQuery:
    """Keep the table at ``place`` up to date until the query is stopped.

    Spark's file stream takes each path once and would miss files that are written
    again, so the stream is a clock, and each of its batches is one run of
    :func:`sync_ride_folders`.
    """
    clock = spark.readStream.format("rate").load().writeStream.option("checkpointLocation", checkpoint)
    return clock.foreachBatch(lambda tick, _: sync_ride_folders(tick.sparkSession, root, place)).trigger(processingTime=every).start()
