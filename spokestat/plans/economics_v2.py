"""The second per-bike economics model.

Only its outputs survive: a fleet summary (mean profit, mean margin,
profitable share, payback months, seasonality coefficient), revenue and cost
structures with four cost lines (no marketing), a seasonal table and a
station table. Its cost lines and the flat maintenance charge of 0.15 per
trip are what those outputs imply; the rest of the model is the first one's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.operators import economics, fleet, insights
from spokestat.sources import sinks

# Flat maintenance charge per trip for every tier, and no marketing cost.
V2_TERMS = economics.CategoryTerms(
    premium=(1.2, 1.5, 0.15),
    standard=(1.0, 2.0, 0.15),
    economy=(0.8, 3.0, 0.15),
    low_use=(0.6, 3.0, 0.15),
    unknown=(1.0, 3.0, 0.15),
    marketing_share=0.0,
)

V2_COST_COMPONENTS = ["depreciation", "maintenance", "insurance", "storage"]


def fleet_summary(econ: DataFrame, seasonal: DataFrame) -> DataFrame:
    """Mean profit and margin, profitable share, payback and seasonality coefficient
    (NULL if a season earns nothing)."""
    avgs = insights.fleet_averages(econ)
    payback = insights.payback_months(econ).select("avg_payback_months").scalar()
    coefficient = seasonal.select(F.try_divide(F.max("trip_revenue"), F.min("trip_revenue"))).scalar()
    return avgs.select("*", payback.alias("avg_payback_months"), coefficient.alias("seasonality_coefficient"))


def unit_economics_v2_report(trips: DataFrame, out_dir: str) -> DataFrame:
    """Per-bike economics under the second model, with its summary tables.

    ``trips`` are legacy trips with a start time; bikes are those with an id.
    Writes ``bike_economics``, ``summary``, ``revenue_structure``,
    ``cost_structure``, ``seasonal_analysis`` and ``station_activity`` under
    ``out_dir`` and returns the per-bike table read back from its files.
    """
    spark = trips.sparkSession
    bikes = trips.where(F.col("bikeid").isNotNull())
    econ = economics.bike_economics(fleet.materialized_rollup(bikes), V2_TERMS)
    econ = spark.read.parquet(sinks.write_parquet(econ, f"{out_dir}/bike_economics"))
    seasonal = insights.seasonal_revenue(trips)
    sinks.write_tables({
        "summary": fleet_summary(econ, seasonal),
        "revenue_structure": insights.revenue_structure(econ),
        "cost_structure": insights.cost_structure(econ, V2_COST_COMPONENTS),
        "seasonal_analysis": seasonal,
        "station_activity": insights.station_activity(trips),
    }, out_dir)
    return econ
