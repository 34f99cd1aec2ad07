SELECT source_file, substr(source_file, 1, 4) AS year, count(*) AS rows_read,
  count(*) FILTER (WHERE started_at IS NULL OR ended_at IS NULL) AS dropped_incomplete,
  count(*) FILTER (WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
                   AND NOT (len BETWEEN 180000000 AND 86400000000)) AS dropped_length,
  count(*) FILTER (WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
                   AND len BETWEEN 180000000 AND 86400000000) AS kept
FROM (SELECT *, epoch_us(CAST(ended_at AS TIMESTAMP)) - epoch_us(CAST(started_at AS TIMESTAMP)) AS len FROM monthly_rides)
GROUP BY 1, 2
