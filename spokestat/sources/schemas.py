"""Column layouts and types of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

# The cleaned legacy trip extract (2013-2019): twelve columns in this order.
LEGACY_TRIPS = StructType([
    StructField("trip_id", LongType()),
    StructField("starttime", TimestampNTZType()),
    StructField("stoptime", TimestampNTZType()),
    StructField("bikeid", LongType()),
    StructField("tripduration", DoubleType()),
    StructField("from_station_id", LongType()),
    StructField("from_station_name", StringType()),
    StructField("to_station_id", LongType()),
    StructField("to_station_name", StringType()),
    StructField("usertype", StringType()),
    StructField("gender", StringType()),
    StructField("birthyear", DoubleType()),
])

# One line of a monthly ride file (2023 onward); times are still text.
MONTHLY_RIDES = StructType([
    StructField("ride_id", StringType()),
    StructField("rideable_type", StringType()),
    StructField("started_at", StringType()),
    StructField("ended_at", StringType()),
    StructField("start_station_name", StringType()),
    StructField("start_station_id", StringType()),
    StructField("end_station_name", StringType()),
    StructField("end_station_id", StringType()),
    StructField("start_lat", DoubleType()),
    StructField("start_lng", DoubleType()),
    StructField("end_lat", DoubleType()),
    StructField("end_lng", DoubleType()),
    StructField("member_casual", StringType()),
])

# The landing path of each ride, ``YYYY/YYYYMM-tripdata.csv``.
SOURCE_FILE = StructField("source_file", StringType())

# What-if parameter sets for the fleet economics.
SCENARIO_GRID = StructType([
    StructField("scenario_id", IntegerType()),
    StructField("bike_price", DoubleType()),
    StructField("trips_factor", DoubleType()),
    StructField("maintenance_cost_per_trip", DoubleType()),
])
