-- uses: trips, trip_labels
SELECT count(*) AS total_trips, CAST(min(starttime) AS DATE) AS first_date, CAST(max(starttime) AS DATE) AS last_date,
  (SELECT arg_max(month_ru, n * 100 - month_num) FROM (SELECT month_ru, month_num, count(*) AS n FROM trip_labels GROUP BY ALL)) AS peak_month_ru,
  (SELECT arg_max(day_of_week_ru, n * 100 - wd) FROM (SELECT day_of_week_ru, wd, count(*) AS n FROM trip_labels GROUP BY ALL)) AS peak_weekday_ru,
  (SELECT arg_max(time_period, n * 100 - part_pos) FROM (SELECT time_period, part_pos, count(*) AS n FROM trip_labels GROUP BY ALL)) AS peak_time_period,
  round_even(avg(tripduration) / 60 * 100, 0) / 100 AS avg_duration_min,
  round_even(sum(is_sub)::DOUBLE / count(*) * 100 * 100, 0) / 100 AS subscriber_pct,
  round_even((count(*) FILTER (WHERE gender = 'Male'))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS male_pct,
  round_even((count(*) FILTER (WHERE gender = 'Female'))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS female_pct
FROM trip_labels
