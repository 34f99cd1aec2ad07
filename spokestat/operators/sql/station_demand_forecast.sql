-- uses: merged_rides
SELECT * FROM (
WITH months AS (SELECT t, t % 12 AS m FROM range(34) AS months(t)),
observed AS (
  SELECT s.start_station_id, t, m, coalesce(y, 0) AS y
  FROM (SELECT DISTINCT start_station_id FROM merged_rides
        WHERE start_station_id IS NOT NULL AND started_at >= '2023-01-01' AND started_at < '2025-11-01') s
  CROSS JOIN months
  LEFT JOIN (SELECT start_station_id, (year(started_at) - 2023) * 12 + month(started_at) - 1 AS t, count(*) AS y
             FROM merged_rides GROUP BY ALL) c USING (start_station_id, t)),
centred AS (SELECT *, t - avg(t) OVER w AS dt, y - avg(y) OVER w AS dy FROM observed WINDOW w AS (PARTITION BY start_station_id, m)),
slopes AS (SELECT start_station_id, sum(dt * dy) / sum(dt * dt) AS slope FROM centred GROUP BY start_station_id),
levels AS (SELECT start_station_id, m, slope, avg(y - slope * t) AS level FROM observed JOIN slopes USING (start_station_id) GROUP BY ALL)
SELECT start_station_id, strftime(DATE '2023-01-01' + to_months(n::INT), '%Y-%m') AS year_month,
  CASE WHEN slope * n + level < 0.001 THEN 0 ELSE slope * n + level END AS forecast_departures
FROM levels JOIN range(34, 46) AS ahead(n) ON n % 12 = m)
