SELECT ride_id, rideable_type, s AS started_at, e AS ended_at, start_station_name, start_station_id, end_station_name,
  end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
  (epoch_us(e) - epoch_us(s))::DOUBLE / 1000000.0 AS ride_length_seconds, substr(source_file, 1, 4) AS year
FROM (SELECT *, CAST(started_at AS TIMESTAMP) AS s, CAST(ended_at AS TIMESTAMP) AS e
      FROM monthly_rides WHERE started_at IS NOT NULL AND ended_at IS NOT NULL)
WHERE epoch_us(e) - epoch_us(s) BETWEEN 180000000 AND 86400000000
