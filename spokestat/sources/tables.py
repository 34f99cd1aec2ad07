"""Readers of the analysis tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokestat.sources import schemas
from spokestat.sources.typed import conform


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_legacy_trips(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the legacy trip extract, twelve typed columns."""
    return conform(spark.read.parquet(table_path(root, "legacy_trips")), schemas.LEGACY_TRIPS)


def legacy_trips(spark: SparkSession, root: str) -> DataFrame:
    """Legacy trips usable by the analyses: those with a start time.

    Repeated rows are kept; every analysis counts them as the source did.
    """
    return read_legacy_trips(spark, root).where(F.col("starttime").isNotNull())


def fleet_trips(spark: SparkSession, root: str) -> DataFrame:
    """Legacy trips that belong to a known bike (fleet and economics input)."""
    return legacy_trips(spark, root).where(F.col("bikeid").isNotNull())


def monthly_rides(spark: SparkSession, root: str) -> DataFrame:
    """Raw monthly ride lines with their landing path ``source_file``."""
    # Files can lack columns; all files' columns are aligned by name.
    df = spark.read.option("mergeSchema", True).parquet(table_path(root, "monthly_rides"))
    fields = schemas.MONTHLY_RIDES.fields + [schemas.SOURCE_FILE]
    return conform(df, StructType(fields))


def scenario_grid(spark: SparkSession, root: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(root, "scenario_grid")), schemas.SCENARIO_GRID)
