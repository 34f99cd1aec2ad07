-- uses: merged_rides
SELECT start_station_id, date_trunc('hour', started_at) AS hour_start, count(*) AS departures,
  count(*) FILTER (WHERE member_casual = 'member') AS member_departures
FROM merged_rides WHERE start_station_id IS NOT NULL GROUP BY 1, 2
