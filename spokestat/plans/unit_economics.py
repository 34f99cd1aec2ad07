"""The legacy per-bike unit economics report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokestat.operators import economics, fleet, insights
from spokestat.sources import sinks


def unit_economics_report(trips: DataFrame, scenarios: DataFrame, out_dir: str,
                          terms: economics.CategoryTerms = economics.DEFAULT_TERMS) -> DataFrame:
    """Price trips, classify bikes, compute each bike's profit and loss, write summaries.

    The per-bike table is written once (Parquet) and read back: that cuts the
    lineage to the trip scan, so the summaries below read the fleet-sized
    table instead of re-aggregating the trips, and a lost executor never
    recomputes the trip aggregation. Returns the per-bike table.
    """
    spark = trips.sparkSession
    econ = economics.bike_economics(fleet.materialized_rollup(trips), terms)
    path = sinks.write_parquet(econ, f"{out_dir}/bike_economics")
    econ = spark.read.parquet(path)
    sinks.write_tables({
        "category_summary": insights.category_summary(econ),
        "sensitivity_grid": insights.sensitivity_grid(econ, scenarios),
    }, out_dir)
    return econ
