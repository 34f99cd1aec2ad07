-- uses: trips
SELECT *,
  CAST(month(starttime) AS INTEGER) AS month_num,
  CAST(isodow(starttime) - 1 AS INTEGER) AS wd,
  CAST(hour(starttime) AS INTEGER) AS hr,
  ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август', 'Сентябрь', 'Октябрь', 'Ноябрь', 'Декабрь'][month(starttime)] AS month_ru,
  ['Понедельник', 'Вторник', 'Среда', 'Четверг', 'Пятница', 'Суббота', 'Воскресенье'][isodow(starttime)] AS day_of_week_ru,
  CASE WHEN hour(starttime) BETWEEN 5 AND 11 THEN 1 WHEN hour(starttime) BETWEEN 12 AND 16 THEN 2
       WHEN hour(starttime) BETWEEN 17 AND 21 THEN 3 ELSE 4 END AS part_pos,
  CASE WHEN hour(starttime) BETWEEN 5 AND 11 THEN 'Утро (5:00-11:59)' WHEN hour(starttime) BETWEEN 12 AND 16 THEN 'День (12:00-16:59)'
       WHEN hour(starttime) BETWEEN 17 AND 21 THEN 'Вечер (17:00-21:59)' ELSE 'Ночь (22:00-4:59)' END AS time_period,
  CASE WHEN month(starttime) IN (12, 1, 2) THEN 1 WHEN month(starttime) IN (3, 4, 5) THEN 2
       WHEN month(starttime) IN (6, 7, 8) THEN 3 ELSE 4 END AS season_pos,
  CASE WHEN month(starttime) IN (12, 1, 2) THEN 'Зима' WHEN month(starttime) IN (3, 4, 5) THEN 'Весна'
       WHEN month(starttime) IN (6, 7, 8) THEN 'Лето' ELSE 'Осень' END AS season_ru,
  CASE WHEN usertype = 'Subscriber' THEN 1 ELSE 0 END AS is_sub,
  CAST(trunc(2025 - birthyear) AS INTEGER) AS age_years
FROM trips
