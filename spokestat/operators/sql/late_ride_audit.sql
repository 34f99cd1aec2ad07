SELECT source_file, file_month, count(*) AS rides,
  count(*) FILTER (WHERE s < month_start) AS before_month,
  count(*) FILTER (WHERE s >= month_start + INTERVAL 1 MONTH) AS after_month,
  count(*) FILTER (WHERE year(s) <> CAST(substr(source_file, 1, 4) AS INTEGER)) AS other_year
FROM (
  SELECT source_file, regexp_extract(source_file, '/(\d{6})', 1) AS file_month, CAST(started_at AS TIMESTAMP) AS s,
    strptime(regexp_extract(source_file, '/(\d{6})', 1) || '01', '%Y%m%d') AS month_start
  FROM monthly_rides WHERE started_at IS NOT NULL)
GROUP BY 1, 2
