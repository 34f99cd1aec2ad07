-- uses: trips
SELECT station_id, day, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net_flow FROM (
  SELECT from_station_id AS station_id, CAST(starttime AS DATE) AS day, 1 AS dep, 0 AS arr FROM trips
  UNION ALL
  SELECT to_station_id, CAST(coalesce(stoptime, starttime) AS DATE), 0, 1 FROM trips)
GROUP BY 1, 2
