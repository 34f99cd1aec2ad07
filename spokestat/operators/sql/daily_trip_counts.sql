-- uses: trips
SELECT CAST(starttime AS DATE) AS trip_date, count(*) AS trips,
  count(*) FILTER (WHERE usertype = 'Subscriber') AS subscriber_trips,
  count(*) FILTER (WHERE usertype = 'Customer') AS customer_trips,
  round_even(avg(tripduration) * 100, 0) / 100 AS avg_duration
FROM trips GROUP BY 1
