-- uses: merged_rides
SELECT start_station_id, count(*) AS rides,
  count(*) FILTER (WHERE rideable_type IN ('electric_bike', 'electric_scooter')) AS electric_rides,
  (count(*) FILTER (WHERE rideable_type IN ('electric_bike', 'electric_scooter')))::DOUBLE / count(*) * 100 AS electric_pct
FROM merged_rides WHERE start_station_id IS NOT NULL GROUP BY 1
