-- uses: trips, trip_labels
SELECT month_num, month_ru, season_ru, count(*) AS total_trips,
  round_even(avg(tripduration) * 100, 0) / 100 AS avg_duration,
  round_even(sum(is_sub)::DOUBLE / count(*) * 100 * 100, 0) / 100 AS subscriber_pct
FROM trip_labels GROUP BY month_num, month_ru, season_ru
