-- uses: trips, trip_labels
SELECT d.weekday, d.day_of_week_ru, d.weekday >= 5 AS is_weekend, a.total_trips, a.avg_duration, a.subscriber_pct
FROM (SELECT * FROM (VALUES (0, 'Понедельник'), (1, 'Вторник'), (2, 'Среда'), (3, 'Четверг'), (4, 'Пятница'),
                            (5, 'Суббота'), (6, 'Воскресенье')) v(weekday, day_of_week_ru)) d
LEFT JOIN (
  SELECT wd, count(*) AS total_trips,
    round_even(avg(tripduration) * 100, 0) / 100 AS avg_duration,
    round_even(sum(is_sub)::DOUBLE / count(*) * 100 * 100, 0) / 100 AS subscriber_pct
  FROM trip_labels GROUP BY wd) a ON a.wd = d.weekday
