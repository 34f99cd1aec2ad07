-- uses: merged_rides
SELECT ride_id, started_at, start_lat, start_lng, nearest.station_id AS nearest_station_id, nearest.metres AS distance_m
FROM merged_rides LEFT JOIN (
  SELECT lat, lng, min(struct_pack(metres := metres, station_id := station_id)) AS nearest FROM (
    SELECT lat, lng, station_id, 2 * 6371000 * asin(sqrt(least(1.0, sin(radians(lat - s_lat) / 2) ** 2
             + cos(radians(lat)) * cos(radians(s_lat)) * sin(radians(lng - s_lng) / 2) ** 2))) AS metres
    FROM (SELECT DISTINCT start_lat AS lat, start_lng AS lng FROM merged_rides WHERE start_station_id IS NULL),
         (SELECT start_station_id AS station_id, avg(start_lat) AS s_lat, avg(start_lng) AS s_lng
          FROM merged_rides WHERE start_station_id IS NOT NULL GROUP BY start_station_id))
  GROUP BY lat, lng) ON start_lat = lat AND start_lng = lng
WHERE start_station_id IS NULL
