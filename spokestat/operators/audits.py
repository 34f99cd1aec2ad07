"""Data-quality audits of the raw ride lines and the legacy station names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokestat.operators import cleaning


def ride_cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per monthly file: rows read, dropped for a missing time, dropped for an
    impossible length, and kept. ``kept`` sums to the merged ride count."""
    micros = cleaning.ride_length_micros()
    plausible = cleaning.plausible_length(micros)
    parsed = raw.select("source_file", F.col("started_at").isNotNull().alias("has_start"),
                        F.col("ended_at").isNotNull().alias("has_end"),
                        cleaning.parse_ride_time("started_at").alias("started_at"),
                        cleaning.parse_ride_time("ended_at").alias("ended_at"))
    complete = F.col("has_start") & F.col("has_end")
    return (parsed.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows_read"),
                 F.count_if(~complete).alias("dropped_incomplete"),
                 F.count_if(complete & ~plausible).alias("dropped_length"),
                 F.count_if(complete & plausible).alias("kept"))
            .select("source_file", cleaning.folder_year(F.col("source_file")).alias("year"),
                    "rows_read", "dropped_incomplete", "dropped_length", "kept"))


def late_ride_audit(raw: DataFrame) -> DataFrame:
    """Per monthly file: rides starting before or after the file's month, and
    rides whose start year differs from the folder year."""
    month_text = F.regexp_extract(F.col("source_file"), r"/(\d{6})", 1)
    y = F.substring(month_text, 1, 4).cast("int")
    m = F.substring(month_text, 5, 2).cast("int")
    zero = F.lit(0)
    month_start = F.make_timestamp_ntz(y, m, F.lit(1), zero, zero, zero)
    next_start = F.make_timestamp_ntz(F.when(m == 12, y + 1).otherwise(y), F.when(m == 12, 1).otherwise(m + 1),
                                      F.lit(1), zero, zero, zero)
    st = F.col("started_at")
    folder = cleaning.folder_year(F.col("source_file")).cast("int")
    rides = raw.where(F.col("started_at").isNotNull()).select(
        "source_file", month_text.alias("file_month"), cleaning.parse_ride_time("started_at").alias("started_at"),
        month_start.alias("month_start"), next_start.alias("next_start"), folder.alias("folder"))
    return (rides.groupBy("source_file", "file_month")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count_if(st < F.col("month_start")).alias("before_month"),
                 F.count_if(st >= F.col("next_start")).alias("after_month"),
                 F.count_if(F.year(st) != F.col("folder")).alias("other_year")))


def duplicate_ride_audit(raw: DataFrame, key: str = "ride_id", origin: str = "source_file") -> DataFrame:
    """Ride keys listed more than once, with copies, files, and whether the
    copies agree in every column but the landing path.

    Agreement is tested exactly as ``min(row) == max(row)`` over the key's rows:
    two mergeable aggregates, with no hashing and no collection of the rows.
    Keys are counted first, so only rows of repeated keys are compared.
    """
    repeated = raw.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    others = [c for c in raw.columns if c not in (key, origin)]
    row = F.struct(*[F.col(c) for c in others])
    return (raw.join(repeated, key, "left_semi").groupBy(key)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(origin).alias("files"),
                 F.min(row).alias("lo"), F.max(row).alias("hi"))
            .select(key, "copies", "files", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def station_name_variants(all_trips: DataFrame) -> DataFrame:
    """Origin stations recorded under two or more exact names, with each
    name's trips and first and last start.

    The window counts names per station over the (station, name) aggregate,
    which holds a few rows per station.
    """
    pairs = (all_trips.groupBy(F.col("from_station_id").alias("station_id"),
                               F.col("from_station_name").alias("station_name"))
             .agg(F.count(F.lit(1)).alias("trips"), F.min("starttime").alias("first_start"),
                  F.max("starttime").alias("last_start")))
    names = F.count(F.col("station_name")).over(Window.partitionBy("station_id"))
    return pairs.withColumn("names", names).where(F.col("names") >= 2).drop("names")
