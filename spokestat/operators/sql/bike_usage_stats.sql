-- uses: trips, priced_trips, bike_rollup
SELECT bikeid, n AS total_trips, round_even(mean_duration * 100, 0) / 100 AS avg_duration,
  round_even(sum_duration * 100, 0) / 100 AS total_duration, unique_stations,
  round_even(subscriber_trips::DOUBLE / n * 100, 0) / 100 AS subscriber_ratio
FROM bike_rollup
