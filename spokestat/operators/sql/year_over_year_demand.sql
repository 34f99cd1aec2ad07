-- uses: merged_rides
SELECT m.month_num,
  count(r.started_at) FILTER (WHERE year(r.started_at) = 2023) AS rides_2023,
  count(r.started_at) FILTER (WHERE year(r.started_at) = 2024) AS rides_2024,
  count(r.started_at) FILTER (WHERE year(r.started_at) = 2025) AS rides_2025
FROM (SELECT CAST(range AS INTEGER) AS month_num FROM range(1, 13)) m
LEFT JOIN merged_rides r ON month(r.started_at) = m.month_num
GROUP BY m.month_num
