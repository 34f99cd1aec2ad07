-- uses: merged_rides
SELECT CAST(started_at AS DATE) AS ride_date, count(*) AS rides, count(*) FILTER (WHERE member_casual = 'member') AS member_rides,
  avg(ride_length_seconds) AS avg_ride_length
FROM merged_rides GROUP BY 1
