"""The end-to-end reports write every table they promise, with the right rows."""

import os

from spokestat.operators import demand, economics, fleet, insights
from spokestat.plans import economics_v2, seasonality, unit_economics
from spokestat.sources import tables
from tests.compare import assert_same_rows


def read_csv_like(spark, path, like):
    return spark.read.schema(like.schema).option("header", True).csv(path)


def test_seasonality_report_tables(spark, sf001, scratch):
    trips = tables.legacy_trips(spark, sf001)
    seasonality.seasonality_report(trips, scratch)
    direct = {"monthly_summary": demand.monthly_summary(trips), "season_summary": demand.season_summary(trips),
              "weekday_summary": demand.weekday_summary(trips), "day_part_summary": demand.day_part_summary(trips),
              "weekday_hour_matrix": demand.weekday_hour_matrix(trips),
              "year_season_matrix": demand.year_season_matrix(trips),
              "readable_trips": demand.readable_trips(trips)}
    for name, df in direct.items():
        written = read_csv_like(spark, os.path.join(scratch, name), df)
        assert_same_rows(written.toPandas(), df.toPandas(), name)


def test_unit_economics_report_tables(spark, sf001, scratch):
    trips = tables.fleet_trips(spark, sf001)
    grid = tables.scenario_grid(spark, sf001)
    econ = unit_economics.unit_economics_report(trips, grid, scratch)
    direct = economics.bike_economics(fleet.bike_rollup(trips))
    assert_same_rows(econ.toPandas(), direct.toPandas(), "bike_economics")
    for name, df in {"category_summary": insights.category_summary(direct),
                     "sensitivity_grid": insights.sensitivity_grid(direct, grid)}.items():
        assert_same_rows(read_csv_like(spark, os.path.join(scratch, name), df).toPandas(), df.toPandas(), name)


def test_second_economics_model_tables(spark, sf001, scratch):
    trips = tables.legacy_trips(spark, sf001)
    econ = economics_v2.unit_economics_v2_report(trips, scratch)
    assert set(econ.select("marketing_cost").distinct().toPandas().marketing_cost) == {0.0}
    costs = read_csv_like(spark, os.path.join(scratch, "cost_structure"),
                          insights.cost_structure(econ, economics_v2.V2_COST_COMPONENTS)).toPandas()
    assert sorted(costs.component) == sorted(economics_v2.V2_COST_COMPONENTS)
    assert abs(costs.pct.sum() - 100) < 1e-9
    for name in ("summary", "revenue_structure", "seasonal_analysis", "station_activity"):
        assert os.path.exists(os.path.join(scratch, name, "_SUCCESS")), name
