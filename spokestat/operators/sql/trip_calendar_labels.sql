-- uses: trips, trip_labels
SELECT trip_id, CAST(year(starttime) AS INTEGER) AS year, month_num AS month, hr AS hour, wd AS weekday,
  CAST(starttime AS DATE) AS trip_date, day_of_week_ru, month_ru, time_period, season_ru, wd >= 5 AS is_weekend,
  strftime(starttime, '%Y-%m') AS year_month,
  printf('%d-W%02d', year(starttime), (dayofyear(starttime) + 6 - wd) // 7) AS year_week
FROM trip_labels
