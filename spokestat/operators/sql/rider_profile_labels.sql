-- uses: trips, trip_labels
SELECT trip_id,
  CASE usertype WHEN 'Subscriber' THEN 'Подписчик' WHEN 'Customer' THEN 'Клиент' ELSE 'Неизвестно' END AS usertype_ru,
  CASE gender WHEN 'Male' THEN 'Мужской' WHEN 'Female' THEN 'Женский' ELSE 'Не указан' END AS gender_ru,
  age_years,
  CASE WHEN age_years IS NULL THEN NULL WHEN age_years < 18 THEN 'До 18 лет' WHEN age_years <= 24 THEN '18-24 года'
       WHEN age_years <= 34 THEN '25-34 года' WHEN age_years <= 44 THEN '35-44 года' WHEN age_years <= 54 THEN '45-54 года'
       WHEN age_years <= 64 THEN '55-64 года' ELSE '65+ лет' END AS age_group_ru
FROM trip_labels
