-- uses: trips, trip_labels
SELECT season_ru, total_trips, avg_duration, subscriber_pct, days_in_data,
  CASE WHEN days_in_data = 0 THEN NULL ELSE round_even(total_trips::DOUBLE / days_in_data, 0) END AS avg_daily_trips
FROM (
  SELECT season_ru, count(*) AS total_trips,
    round_even(avg(tripduration) * 100, 0) / 100 AS avg_duration,
    round_even(sum(is_sub)::DOUBLE / count(*) * 100 * 100, 0) / 100 AS subscriber_pct,
    (epoch_us(max(starttime)) - epoch_us(min(starttime))) // 86400000000 AS days_in_data
  FROM trip_labels GROUP BY season_ru)
