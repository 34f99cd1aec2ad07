SELECT station_id, station_name, trips, first_start, last_start FROM (
  SELECT from_station_id AS station_id, from_station_name AS station_name, count(*) AS trips,
    min(starttime) AS first_start, max(starttime) AS last_start,
    count(*) OVER (PARTITION BY from_station_id) AS names
  FROM legacy_trips GROUP BY 1, 2)
WHERE names >= 2
