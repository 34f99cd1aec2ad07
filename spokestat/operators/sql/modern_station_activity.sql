-- uses: merged_rides
SELECT start_station_id, count(*) AS departures, count(*) FILTER (WHERE member_casual = 'member') AS member_departures,
  avg(ride_length_seconds) AS avg_ride_length
FROM merged_rides WHERE start_station_id IS NOT NULL GROUP BY 1
