-- uses: merged_rides
SELECT station_id, moment::DATE AS event_date, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals,
  greatest(max(missing), 0)::BIGINT AS bikes_needed, greatest(-min(missing), 0)::BIGINT AS docks_needed
FROM (SELECT *, sum(d - a) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS missing
      FROM (SELECT start_station_id AS station_id, started_at AS moment, 1 AS d, 0 AS a FROM merged_rides
            UNION ALL SELECT end_station_id, ended_at, 0, 1 FROM merged_rides)
      WHERE station_id IS NOT NULL)
GROUP BY ALL
