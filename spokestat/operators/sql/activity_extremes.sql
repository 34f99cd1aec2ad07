-- uses: trips, trip_labels
SELECT dimension,
  arg_max(label, n * 100 - pos) AS busiest_label, max(n) AS busiest_trips,
  CASE WHEN dimension = 'time_period' THEN NULL ELSE arg_min(label, n * 100 + pos) END AS quietest_label,
  CASE WHEN dimension = 'time_period' THEN NULL ELSE min(n) END AS quietest_trips
FROM (
  SELECT 'season' AS dimension, season_ru AS label, season_pos AS pos, count(*) AS n FROM trip_labels GROUP BY ALL
  UNION ALL SELECT 'month', month_ru, month_num, count(*) FROM trip_labels GROUP BY ALL
  UNION ALL SELECT 'weekday', day_of_week_ru, wd, count(*) FROM trip_labels GROUP BY ALL
  UNION ALL SELECT 'time_period', time_period, part_pos, count(*) FROM trip_labels GROUP BY ALL)
GROUP BY dimension
