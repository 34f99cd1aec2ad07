-- uses: trips, priced_trips, bike_rollup
SELECT bikeid, n AS trips, first_start, last_start,
  (epoch_us(last_start) - epoch_us(first_start)) // 86400000000 + 1 AS active_days, trip_revenue
FROM bike_rollup
