"""Report jobs: one ``(spark, data_dir) -> DataFrame`` function per report.

``data_dir`` is a folder holding the input tables as Parquet
(``legacy_trips``, ``monthly_rides``, ``scenario_grid``). Each job reads only
the tables it needs and returns a lazy DataFrame; nothing is collected to the
driver. Jobs that must also write tables or run streams write under the
session's shared work folder (see :func:`spokestat.session.work_root`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestat.functions import calendar as cal
from spokestat.operators import audits, cleaning, demand, economics, fleet, insights, modern, rebalancing, sketches, stations
from spokestat.plans import economics_v2, history, ingest, seasonality, sync, unit_economics
from spokestat.session import materialize, path_fingerprint, work_root
from spokestat.sources import landing, tables
from spokestat.streaming import rides as streams


# --- legacy trips: enrichment ----------------------------------------------

def trip_calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and Russian labels of each legacy trip's start."""
    return demand.trip_calendar_labels(tables.legacy_trips(spark, data_dir))


def trip_duration_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start/stop text and readable duration of each legacy trip."""
    return demand.trip_duration_text(tables.legacy_trips(spark, data_dir))


def rider_profile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """User type, gender, age and age band labels of each legacy trip."""
    return demand.rider_profile_labels(tables.legacy_trips(spark, data_dir))


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first thousand readable legacy trips in trip key order."""
    return demand.sample_trips(demand.readable_trips(tables.legacy_trips(spark, data_dir)))


# --- legacy trips: demand --------------------------------------------------

def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean duration and subscriber share per calendar month."""
    return demand.monthly_summary(tables.legacy_trips(spark, data_dir))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, days spanned and trips per day per season."""
    return demand.season_summary(tables.legacy_trips(spark, data_dir))


def weekday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per weekday, all seven present."""
    return demand.weekday_summary(tables.legacy_trips(spark, data_dir))


def day_part_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per part of the day, all four present."""
    return demand.day_part_summary(tables.legacy_trips(spark, data_dir))


def age_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per rider age band."""
    return demand.age_group_summary(tables.legacy_trips(spark, data_dir))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips in a weekday by hour grid."""
    return demand.weekday_hour_matrix(tables.legacy_trips(spark, data_dir))


def year_season_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by calendar year and season."""
    return demand.year_season_matrix(tables.legacy_trips(spark, data_dir))


def season_peak_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest over quietest season."""
    return demand.season_peak_ratio(tables.legacy_trips(spark, data_dir))


def gender_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female share of all legacy trips."""
    return demand.gender_split(tables.legacy_trips(spark, data_dir))


def trip_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline legacy figures in one row."""
    return demand.trip_kpis(tables.legacy_trips(spark, data_dir))


def activity_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest and quietest labels of each calendar dimension."""
    return demand.activity_extremes(tables.legacy_trips(spark, data_dir))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per calendar day by user type."""
    return demand.daily_trip_counts(tables.legacy_trips(spark, data_dir))


def weekly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per Monday-first week."""
    return demand.weekly_trip_counts(tables.legacy_trips(spark, data_dir))


def station_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip flows between station pairs."""
    return demand.station_pair_counts(tables.legacy_trips(spark, data_dir))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net inflow per legacy station and day."""
    return demand.station_net_flow(tables.legacy_trips(spark, data_dir))


def station_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean net inflow of bikes per legacy station and hour of day."""
    return demand.station_hourly_net_flow(tables.legacy_trips(spark, data_dir))


def bike_monthly_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, ridden seconds and days used per bike and month."""
    return demand.bike_monthly_utilisation(tables.legacy_trips(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and span of the legacy table."""
    return demand.dataset_profile(tables.read_legacy_trips(spark, data_dir))


# --- legacy trips: pricing, fleet and unit economics -----------------------

def _rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.materialized_rollup(tables.fleet_trips(spark, data_dir))


def _economics(spark: SparkSession, data_dir: str) -> DataFrame:
    return economics.bike_economics(_rollup(spark, data_dir))


def trip_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare of every legacy trip by era, rider type, duration tier and season."""
    return fleet.priced_trips(tables.legacy_trips(spark, data_dir))


def subscriber_trips_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber trips of 2013-2019 tagged with their fee era."""
    return cleaning.subscriber_trips_by_era(tables.legacy_trips(spark, data_dir))


def bike_usage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bike trips, durations, station spread and subscriber share."""
    return fleet.bike_usage_stats(_rollup(spark, data_dir))


def usage_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet quartiles of trips per bike and 75th percentile of station spread."""
    return fleet.usage_thresholds(fleet.bike_usage_stats(_rollup(spark, data_dir)))


def classify_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tier and usage flavor of every bike."""
    return fleet.classify_bikes(fleet.bike_usage_stats(_rollup(spark, data_dir)))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes per load tier and per usage flavor."""
    return fleet.segment_counts(fleet.classify_bikes(fleet.bike_usage_stats(_rollup(spark, data_dir))))


def bike_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bike: trips, longest gap between trips and long idle spells."""
    return fleet.bike_idle_gaps(tables.fleet_trips(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes left, taken away and brought in between trips, per legacy station."""
    return fleet.bike_relocations(tables.fleet_trips(spark, data_dir))


def fare_tier_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fares per 30-minute duration block, era and rider type."""
    return fleet.fare_tier_histogram(tables.legacy_trips(spark, data_dir))


def bike_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bike trips, first and last start, active days and fares."""
    return economics.bike_activity(fleet.bike_rollup(tables.fleet_trips(spark, data_dir)))


def subscription_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription fees allocated to each bike."""
    return economics.subscription_revenue_table(fleet.bike_rollup(tables.fleet_trips(spark, data_dir)))


def bike_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and loss of every bike (without writing any table)."""
    return _economics(spark, data_dir)


def yearly_bike_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and loss of each bike in each year, under the tier it earned the year before."""
    trips = tables.fleet_trips(spark, data_dir).withColumn("year", F.year("starttime"))
    return economics.yearly_bike_economics(fleet.materialized_rollup(trips, by=["year"]))


def bike_service_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each tier's bikes still in service after so many active days."""
    return economics.bike_service_life(_rollup(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tier profit, margin, ROI and load."""
    return insights.category_summary(_economics(spark, data_dir))


def category_flavor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes and profit per tier and flavor."""
    return insights.category_flavor_summary(_economics(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tier bikes, mean profit and ROI, and share of the fleet."""
    return insights.category_share(_economics(spark, data_dir))


def fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet investment, profit, ROI and profitable bikes."""
    return insights.fleet_totals(_economics(spark, data_dir))


def profitable_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes with positive profit."""
    return insights.profitable_bikes(_economics(spark, data_dir))


def bike_roi_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bike trips, ROI and tier code."""
    return insights.bike_roi_points(_economics(spark, data_dir))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of eight per-bike measures."""
    return insights.metric_correlations(_economics(spark, data_dir))


def profit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of profit per tier."""
    return insights.profit_distribution(_economics(spark, data_dir))


def average_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet mean of each per-bike measure."""
    return insights.average_bike(_economics(spark, data_dir))


def category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised scores of the top three tiers."""
    return insights.category_scores(_economics(spark, data_dir))


def cost_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value waterfall of the average bike."""
    return insights.cost_waterfall(insights.average_bike(_economics(spark, data_dir)))


def sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-bike profit and ROI under each what-if scenario."""
    return insights.sensitivity_grid(_economics(spark, data_dir), tables.scenario_grid(spark, data_dir))


def sensitivity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the what-if grid."""
    return insights.sensitivity_summary(sensitivity_grid(spark, data_dir))


def revenue_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet revenue by source."""
    return insights.revenue_structure(_economics(spark, data_dir))


def cost_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet costs by component."""
    return insights.cost_structure(_economics(spark, data_dir))


def fleet_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean profit, mean margin and profitable share."""
    return insights.fleet_averages(_economics(spark, data_dir))


def payback_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean payback time of profitable bikes."""
    return insights.payback_months(_economics(spark, data_dir))


def seasonal_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fares per season against the weakest season."""
    return insights.seasonal_revenue(tables.legacy_trips(spark, data_dir))


def revenue_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each year's change in fare revenue came from."""
    return insights.revenue_growth_drivers(tables.legacy_trips(spark, data_dir))


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, distinct bikes and fares per origin station."""
    return insights.station_activity(tables.legacy_trips(spark, data_dir))


# --- monthly rides 2023-2025 -----------------------------------------------

def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rides computed on the fly (no table written)."""
    return cleaning.clean_rides(tables.monthly_rides(spark, data_dir))


def _out(spark: SparkSession, job: str, data_dir: str) -> str:
    """New output folder of one run of a writing job, so results of earlier runs stay readable."""
    return f"{work_root(spark)}/spokestat/{job}/{path_fingerprint(data_dir)}/{uuid.uuid4().hex}"


def _place(spark: SparkSession, job: str, source: str) -> str:
    """The one place of a table that each run over the same source replaces."""
    return f"{work_root(spark)}/spokestat/tables/{job}/{path_fingerprint(source)}"


def merge_monthly_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, year-tag and write the merged ride table; return it as written."""
    return ingest.merge_monthly_rides(tables.monthly_rides(spark, data_dir), _place(spark, "merged_rides", data_dir))


def import_ride_folders(spark: SparkSession, root: str) -> DataFrame:
    """Build the merged ride table from the monthly CSV files in ``root``'s year folders."""
    # The merged table and the returned rides both read the lines, but the CSV files are parsed once.
    raw = materialize(landing.read_monthly_files(spark, root, landing.year_folders(spark, root)), "ride-lines")
    return ingest.merge_monthly_rides(raw, _place(spark, "merged_rides", root))


def sync_ride_folders(spark: SparkSession, root: str) -> DataFrame:
    """Bring the merged ride table up to date with the CSV files in ``root``'s year folders, and return it."""
    return sync.sync_ride_folders(spark, root, _place(spark, "synced_rides", root))


def fill_missing_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ride lines with missing station names set to the off-station label."""
    return cleaning.fill_missing_stations(tables.monthly_rides(spark, data_dir))


def modern_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, mean length and member share per start month."""
    return modern.modern_monthly_summary(_merged(spark, data_dir))


def modern_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, mean length and member share per season of the cleaned rides."""
    return modern.modern_season_summary(_merged(spark, data_dir))


def modern_weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rides in a weekday by start-hour grid."""
    return modern.modern_weekday_hour_matrix(_merged(spark, data_dir))


def member_conversion_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and member share per start station and year."""
    return modern.member_conversion_by_station(_merged(spark, data_dir))


def electric_share_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and electric-vehicle share per start station."""
    return modern.electric_share_by_station(_merged(spark, data_dir))


def modern_day_part_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and mean length per day part and rider type."""
    return modern.modern_day_part_summary(_merged(spark, data_dir))


def rideable_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle type shares per month."""
    return modern.rideable_mix_by_month(_merged(spark, data_dir))


def modern_station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per start station code."""
    return modern.modern_station_activity(_merged(spark, data_dir))


def year_over_year_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per month for 2023, 2024 and 2025 side by side."""
    return modern.year_over_year_demand(_merged(spark, data_dir))


def peak_vehicles_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most vehicles of each type on the road at once, per day."""
    return modern.peak_vehicles_in_use(_merged(spark, data_dir))


def locate_undocked_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest station to each ride that began away from one."""
    return stations.locate_undocked_rides(_merged(spark, data_dir))


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures expected at each station in each month of the coming year."""
    return stations.station_demand_forecast(_merged(spark, data_dir))


def station_stock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes and free docks each station needs at midnight to last the day."""
    return rebalancing.station_stock_needs(_merged(spark, data_dir))


def overnight_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes to move between stations each night, over the least distance."""
    return rebalancing.overnight_rebalancing_plan(_merged(spark, data_dir))


def ride_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, dropped and kept by the cleaning, per monthly file."""
    return audits.ride_cleaning_audit(tables.monthly_rides(spark, data_dir))


def late_ride_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides outside their file's month or year, per monthly file."""
    return audits.late_ride_audit(tables.monthly_rides(spark, data_dir))


def duplicate_ride_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride keys listed more than once."""
    return audits.duplicate_ride_audit(tables.monthly_rides(spark, data_dir))


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy stations recorded under several names."""
    return audits.station_name_variants(tables.read_legacy_trips(spark, data_dir))


# --- approximate statistics -------------------------------------------------

def approx_distinct_bikes_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and estimated distinct bikes per legacy origin station."""
    return sketches.approx_distinct_per_group(tables.fleet_trips(spark, data_dir), "from_station_id", "bikeid",
                                              "departures", "approx_bikes")


def approx_usage_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip quartiles and station-spread 75th percentile within 1% rank error."""
    stats = fleet.bike_usage_stats(_rollup(spark, data_dir))
    return sketches.quantiles(stats, [], [("total_trips", [0.25, 0.5, 0.75], ["trips_p25", "trips_p50", "trips_p75"]),
                                          ("unique_stations", [0.75], ["stations_p75"])])


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit quartiles per load tier within 1% rank error."""
    return sketches.quantiles(_economics(spark, data_dir), ["category"],
                              [("profit", [0.25, 0.5, 0.75], ["q1", "median", "q3"])], count_name="bikes")


def approx_ride_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile ride length per month within 0.5% rank error."""
    rides = _merged(spark, data_dir).withColumn("year_month", cal.year_month("started_at"))
    return sketches.quantiles(rides, ["year_month"], [("ride_length_seconds", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])],
                              count_name="rides")


# --- end-to-end reports -----------------------------------------------------

def unified_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips of both eras in one written table without repeats."""
    return history.unified_trip_history(tables.legacy_trips(spark, data_dir), _merged(spark, data_dir),
                                        _place(spark, "trip_history", data_dir))


def station_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly departures of each station over both eras."""
    return history.station_demand_history(history.trips_of_both_eras(tables.legacy_trips(spark, data_dir), _merged(spark, data_dir)))


def load_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated legacy trips with a start time, as written; others quarantined."""
    return ingest.load_legacy_trips(tables.read_legacy_trips(spark, data_dir), _out(spark, "legacy_trips", data_dir))


def import_legacy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the legacy trips from their CSV extract ``path``; trips without a start time are quarantined."""
    return ingest.load_legacy_trips(landing.read_legacy_csv(spark, path), _out(spark, "legacy_trips", path))


def seasonality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable trip export plus demand tables, written; returns the export."""
    return seasonality.seasonality_report(tables.legacy_trips(spark, data_dir), _out(spark, "seasonality", data_dir))


def unit_economics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bike profit and loss plus summaries, written; returns the per-bike table."""
    return unit_economics.unit_economics_report(tables.fleet_trips(spark, data_dir),
                                                tables.scenario_grid(spark, data_dir),
                                                _out(spark, "unit_economics", data_dir))


def unit_economics_v2_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bike economics under the second model, with its summaries written."""
    return economics_v2.unit_economics_v2_report(tables.legacy_trips(spark, data_dir),
                                                 _out(spark, "unit_economics_v2", data_dir))


# --- streams ------------------------------------------------------------------

def _landing(data_dir: str) -> str:
    """The ride table's file as a one-file landing location for the stream source."""
    return f"{data_dir.rstrip('/')}/{{monthly_rides.parquet}}"


def _stream_dirs(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    # Progress belongs to the files as they are now: a table rewritten in place is a new source.
    pattern = spark._jvm.org.apache.hadoop.fs.Path(source)
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    state = sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in found or [])
    base = f"{work_root(spark)}/spokestat/streams/{streams.STATE_LAYOUT}/{name}/{path_fingerprint(f'{source} {state}')}"
    return f"{base}/table", f"{base}/checkpoint"


def stream_monthly_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ride files into the merged table until caught up; return the table."""
    source = _landing(data_dir)
    table, checkpoint = _stream_dirs(spark, "merged_rides", source)
    streams.stream_merged_rides(streams.ride_stream(spark, source), table, checkpoint)
    return streams.read_merged_table(spark, table)


def stream_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ride files into hourly departure totals; return the totals."""
    source = _landing(data_dir)
    table, checkpoint = _stream_dirs(spark, "hourly_departures", source)
    streams.stream_hourly_departures(streams.ride_stream(spark, source), table, checkpoint)
    return streams.read_hourly_departures(spark, table)


def stream_daily_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ride files into daily ride totals; return the totals."""
    source = _landing(data_dir)
    table, checkpoint = _stream_dirs(spark, "daily_rides", source)
    streams.stream_daily_rides(streams.ride_stream(spark, source), table, checkpoint)
    return streams.read_daily_rides(spark, table)
