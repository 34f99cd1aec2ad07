SELECT ride_id, count(*) AS copies, count(DISTINCT source_file) AS files,
  count(DISTINCT (rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id,
                  start_lat, start_lng, end_lat, end_lng, member_casual)) = 1 AS identical
FROM monthly_rides GROUP BY ride_id HAVING count(*) >= 2
