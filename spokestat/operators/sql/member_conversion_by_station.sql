-- uses: merged_rides
SELECT start_station_id, CAST(year(started_at) AS INTEGER) AS start_year, count(*) AS rides,
  (count(*) FILTER (WHERE member_casual = 'member'))::DOUBLE / count(*) * 100 AS member_pct
FROM merged_rides WHERE start_station_id IS NOT NULL GROUP BY 1, 2
