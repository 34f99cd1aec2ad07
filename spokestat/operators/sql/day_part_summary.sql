-- uses: trips, trip_labels
SELECT d.position, d.time_period, a.total_trips, a.avg_duration, a.subscriber_pct
FROM (SELECT * FROM (VALUES (1, 'Утро (5:00-11:59)'), (2, 'День (12:00-16:59)'), (3, 'Вечер (17:00-21:59)'),
                            (4, 'Ночь (22:00-4:59)')) v(position, time_period)) d
LEFT JOIN (
  SELECT part_pos, count(*) AS total_trips,
    round_even(avg(tripduration) * 100, 0) / 100 AS avg_duration,
    round_even(sum(is_sub)::DOUBLE / count(*) * 100 * 100, 0) / 100 AS subscriber_pct
  FROM trip_labels GROUP BY part_pos) a ON a.part_pos = d.position
