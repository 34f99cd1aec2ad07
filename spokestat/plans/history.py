"""One trip history over both eras, from the legacy extract and the merged rides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.functions import rider
from spokestat.session import materialize
from spokestat.sources import sinks, versions


def legacy_history(trips: DataFrame) -> DataFrame:
    """Legacy trips in the common layout; only the exact types Subscriber and Customer name a rider."""
    text = {c: F.col(c).cast("string") for c in ("trip_id", "from_station_id", "to_station_id")}
    kind = F.when(rider.is_subscriber("usertype"), "member").when(F.col("usertype") == "Customer", "casual")
    return trips.select(
        F.lit("legacy").alias("era"), text["trip_id"].alias("trip_key"), F.col("starttime").alias("started_at"),
        F.col("stoptime").alias("ended_at"), F.col("tripduration").alias("duration_seconds"),
        text["from_station_id"].alias("start_station_id"), F.col("from_station_name").alias("start_station_name"),
        text["to_station_id"].alias("end_station_id"), F.col("to_station_name").alias("end_station_name"),
        kind.alias("rider"), "bikeid", F.lit(None).cast("string").alias("rideable_type"), F.year("starttime").alias("start_year"))


def modern_history(rides: DataFrame) -> DataFrame:
    """Merged rides in the common layout."""
    return rides.select(
        F.lit("modern").alias("era"), F.col("ride_id").alias("trip_key"), "started_at", "ended_at",
        F.col("ride_length_seconds").alias("duration_seconds"), "start_station_id", "start_station_name",
        "end_station_id", "end_station_name", F.col("member_casual").alias("rider"),
        F.lit(None).cast("bigint").alias("bikeid"), "rideable_type", F.year("started_at").alias("start_year"))


def trips_of_both_eras(trips: DataFrame, rides: DataFrame) -> DataFrame:
    """The trips of both eras in the common layout; rows equal in every column count once."""
    return legacy_history(trips).unionByName(modern_history(rides)).distinct()


def unified_trip_history(trips: DataFrame, rides: DataFrame, place: str) -> DataFrame:
    """Write the trips of both eras without repeats, one folder per start year, and return the table.

    Rows equal in every column count once. They are dealt out by a hash of the whole
    row, so no station, bike or year can fill one task, and repeats within a task are
    dropped before the shuffle. A rerun replaces the table at ``place`` at once.
    """
    spark = trips.sparkSession
    history = trips_of_both_eras(trips, rides)
    folder = versions.replace_version(spark, place, lambda path: sinks.write_parquet(history, path, partition_by=["start_year"]))
    return spark.read.schema(history.schema).parquet(folder)


def stations_by_name(names: DataFrame) -> DataFrame:
    """The station behind each name: the first of all names that are linked to it by shared ids.

    ``names`` has one row per ``era``, ``station_id`` and ``name`` seen together. Every
    name starts as a station of its own and takes over the first name among those that
    share an id with it. It then also takes over what that name has found, so long
    chains of renamed stations are joined in few steps.
    """
    stations = names.select("name", F.col("name").alias("station")).distinct()
    while True:
        by_id = names.join(stations, "name").groupBy("era", "station_id").agg(F.min("station").alias("station"))
        linked = names.join(by_id, ["era", "station_id"]).groupBy("name").agg(F.min("station").alias("station"))
        ahead = linked.select(F.col("name").alias("station"), F.col("station").alias("first"))
        step = linked.join(ahead, "station").select("name", F.col("first").alias("station"))
        before = stations.withColumnRenamed("station", "before")
        stations = materialize(step.join(before, "name"), "station_names")
        settled = stations.where("station <> before").isEmpty()
        stations = stations.drop("before")
        if settled:
            return stations


def station_demand_history(history: DataFrame) -> DataFrame:
    """Yearly departures of each station over both eras, whatever ids and names it had.

    Trips are first counted per id, name and year, so all that follows works on a
    small table. Names are compared in lower case and without spaces around them.
    """
    named = history.select("era", F.col("start_station_id").alias("station_id"), F.lower(F.trim("start_station_name")).alias("name"),
                           "start_year", "rider").where("station_id IS NOT NULL AND name <> ''")
    counts = materialize(named.groupBy("era", "station_id", "name", "start_year").agg(
        F.count("*").alias("departures"), F.count_if(F.col("rider") == "member").alias("member_departures")), "station_years")
    names = counts.select("era", "station_id", "name").distinct()
    stations = stations_by_name(names)
    ids = names.join(stations, "name").groupBy("station").agg(*[
        F.count_distinct(F.when(F.col("era") == era, F.col("station_id"))).alias(f"{era}_ids") for era in ("legacy", "modern")])
    years = counts.join(stations, "name").groupBy("station", "start_year").agg(
        F.sum("departures").alias("departures"), F.sum("member_departures").alias("member_departures"))
    return years.join(ids, "station").select("station", "start_year", "legacy_ids", "modern_ids", "departures", "member_departures")
