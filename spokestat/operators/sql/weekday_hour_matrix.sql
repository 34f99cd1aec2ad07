-- uses: trips, trip_labels
SELECT d.weekday, d.day_of_week_ru,
  count(*) FILTER (WHERE t.hr = 0) AS h00,
  count(*) FILTER (WHERE t.hr = 1) AS h01,
  count(*) FILTER (WHERE t.hr = 2) AS h02,
  count(*) FILTER (WHERE t.hr = 3) AS h03,
  count(*) FILTER (WHERE t.hr = 4) AS h04,
  count(*) FILTER (WHERE t.hr = 5) AS h05,
  count(*) FILTER (WHERE t.hr = 6) AS h06,
  count(*) FILTER (WHERE t.hr = 7) AS h07,
  count(*) FILTER (WHERE t.hr = 8) AS h08,
  count(*) FILTER (WHERE t.hr = 9) AS h09,
  count(*) FILTER (WHERE t.hr = 10) AS h10,
  count(*) FILTER (WHERE t.hr = 11) AS h11,
  count(*) FILTER (WHERE t.hr = 12) AS h12,
  count(*) FILTER (WHERE t.hr = 13) AS h13,
  count(*) FILTER (WHERE t.hr = 14) AS h14,
  count(*) FILTER (WHERE t.hr = 15) AS h15,
  count(*) FILTER (WHERE t.hr = 16) AS h16,
  count(*) FILTER (WHERE t.hr = 17) AS h17,
  count(*) FILTER (WHERE t.hr = 18) AS h18,
  count(*) FILTER (WHERE t.hr = 19) AS h19,
  count(*) FILTER (WHERE t.hr = 20) AS h20,
  count(*) FILTER (WHERE t.hr = 21) AS h21,
  count(*) FILTER (WHERE t.hr = 22) AS h22,
  count(*) FILTER (WHERE t.hr = 23) AS h23
FROM (SELECT * FROM (VALUES (0, 'Понедельник'), (1, 'Вторник'), (2, 'Среда'), (3, 'Четверг'), (4, 'Пятница'),
                            (5, 'Суббота'), (6, 'Воскресенье')) v(weekday, day_of_week_ru)) d
LEFT JOIN trip_labels t ON t.wd = d.weekday
GROUP BY d.weekday, d.day_of_week_ru
