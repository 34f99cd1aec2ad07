-- uses: trips, trip_labels
SELECT trip_id, strftime(starttime, '%Y-%m-%d %H:%M:%S') AS start_datetime,
  strftime(stoptime, '%Y-%m-%d %H:%M:%S') AS stop_datetime,
  CASE WHEN s < 60 THEN printf('%d сек', s) WHEN s < 3600 THEN printf('%d мин %d сек', s // 60, s % 60)
       ELSE printf('%d ч %d мин', s // 3600, (s % 3600) // 60) END AS duration_readable,
  bikeid, from_station_name, to_station_name, from_station_id, to_station_id,
  CASE usertype WHEN 'Subscriber' THEN 'Подписчик' WHEN 'Customer' THEN 'Клиент' ELSE 'Неизвестно' END AS usertype_ru,
  CASE gender WHEN 'Male' THEN 'Мужской' WHEN 'Female' THEN 'Женский' ELSE 'Не указан' END AS gender_ru,
  age_years,
  CASE WHEN age_years IS NULL THEN NULL WHEN age_years < 18 THEN 'До 18 лет' WHEN age_years <= 24 THEN '18-24 года'
       WHEN age_years <= 34 THEN '25-34 года' WHEN age_years <= 44 THEN '35-44 года' WHEN age_years <= 54 THEN '45-54 года'
       WHEN age_years <= 64 THEN '55-64 года' ELSE '65+ лет' END AS age_group_ru,
  day_of_week_ru, month_ru, season_ru, time_period, strftime(starttime, '%Y-%m') AS year_month
FROM (SELECT *, CAST(trunc(tripduration) AS BIGINT) AS s FROM trip_labels)
