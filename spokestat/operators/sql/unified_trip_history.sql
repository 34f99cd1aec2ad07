-- uses: trips, merged_rides
SELECT 'legacy' AS era, trip_id::VARCHAR AS trip_key, starttime AS started_at, stoptime AS ended_at, tripduration AS duration_seconds,
  from_station_id::VARCHAR AS start_station_id, from_station_name AS start_station_name, to_station_id::VARCHAR AS end_station_id,
  to_station_name AS end_station_name, CASE usertype WHEN 'Subscriber' THEN 'member' WHEN 'Customer' THEN 'casual' END AS rider,
  bikeid, NULL::VARCHAR AS rideable_type, year(starttime)::INT AS start_year
FROM trips
UNION
SELECT 'modern', ride_id, started_at, ended_at, ride_length_seconds, start_station_id, start_station_name, end_station_id,
  end_station_name, member_casual, NULL, rideable_type, year(started_at)::INT
FROM merged_rides
