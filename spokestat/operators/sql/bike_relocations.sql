-- uses: trips
SELECT station_id, sum(stayed)::BIGINT AS stayed, sum(removed)::BIGINT AS removed, sum(delivered)::BIGINT AS delivered
FROM (SELECT unnest([{'station_id': left_at, 'stayed': (left_at = found_at)::INT, 'removed': (left_at <> found_at)::INT, 'delivered': 0},
                     {'station_id': found_at, 'stayed': 0, 'removed': 0, 'delivered': (left_at <> found_at)::INT}], recursive := true)
      FROM (SELECT to_station_id AS left_at, lead(from_station_id) OVER (PARTITION BY bikeid ORDER BY starttime, trip_id) AS found_at
            FROM (SELECT DISTINCT ON (trip_id) * FROM trips WHERE bikeid IS NOT NULL))
      WHERE found_at IS NOT NULL)
GROUP BY station_id HAVING sum(stayed) + sum(removed) + sum(delivered) > 0
