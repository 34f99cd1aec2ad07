SELECT count(*) AS total_rows, 12 AS total_columns, count(DISTINCT bikeid) AS distinct_bikes,
  min(starttime) AS first_start, max(starttime) AS last_start, count(DISTINCT year(starttime)) AS distinct_years
FROM legacy_trips
