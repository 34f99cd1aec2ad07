-- uses: trips, priced_trips, bike_rollup, bike_usage_stats
SELECT quantile_cont(total_trips, 0.25) AS trips_p25, quantile_cont(total_trips, 0.5) AS trips_p50,
  quantile_cont(total_trips, 0.75) AS trips_p75, quantile_cont(unique_stations, 0.75) AS stations_p75
FROM bike_usage_stats
