-- uses: trips
SELECT printf('%d-W%02d', year(starttime), (dayofyear(starttime) + 6 - (isodow(starttime) - 1)) // 7) AS year_week,
  count(*) AS trips, round_even(avg(tripduration) * 100, 0) / 100 AS avg_duration
FROM trips GROUP BY 1
