-- uses: trips
SELECT from_station_id, to_station_id, count(*) AS trips, avg(tripduration) AS avg_duration
FROM trips GROUP BY 1, 2
