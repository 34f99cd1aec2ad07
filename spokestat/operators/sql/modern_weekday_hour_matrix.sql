-- uses: merged_rides
SELECT d.weekday, d.day_of_week_ru,
  count(*) FILTER (WHERE hour(r.started_at) = 0) AS h00,
  count(*) FILTER (WHERE hour(r.started_at) = 1) AS h01,
  count(*) FILTER (WHERE hour(r.started_at) = 2) AS h02,
  count(*) FILTER (WHERE hour(r.started_at) = 3) AS h03,
  count(*) FILTER (WHERE hour(r.started_at) = 4) AS h04,
  count(*) FILTER (WHERE hour(r.started_at) = 5) AS h05,
  count(*) FILTER (WHERE hour(r.started_at) = 6) AS h06,
  count(*) FILTER (WHERE hour(r.started_at) = 7) AS h07,
  count(*) FILTER (WHERE hour(r.started_at) = 8) AS h08,
  count(*) FILTER (WHERE hour(r.started_at) = 9) AS h09,
  count(*) FILTER (WHERE hour(r.started_at) = 10) AS h10,
  count(*) FILTER (WHERE hour(r.started_at) = 11) AS h11,
  count(*) FILTER (WHERE hour(r.started_at) = 12) AS h12,
  count(*) FILTER (WHERE hour(r.started_at) = 13) AS h13,
  count(*) FILTER (WHERE hour(r.started_at) = 14) AS h14,
  count(*) FILTER (WHERE hour(r.started_at) = 15) AS h15,
  count(*) FILTER (WHERE hour(r.started_at) = 16) AS h16,
  count(*) FILTER (WHERE hour(r.started_at) = 17) AS h17,
  count(*) FILTER (WHERE hour(r.started_at) = 18) AS h18,
  count(*) FILTER (WHERE hour(r.started_at) = 19) AS h19,
  count(*) FILTER (WHERE hour(r.started_at) = 20) AS h20,
  count(*) FILTER (WHERE hour(r.started_at) = 21) AS h21,
  count(*) FILTER (WHERE hour(r.started_at) = 22) AS h22,
  count(*) FILTER (WHERE hour(r.started_at) = 23) AS h23
FROM (SELECT * FROM (VALUES (0, 'Понедельник'), (1, 'Вторник'), (2, 'Среда'), (3, 'Четверг'), (4, 'Пятница'),
                            (5, 'Суббота'), (6, 'Воскресенье')) v(weekday, day_of_week_ru)) d
LEFT JOIN merged_rides r ON isodow(r.started_at) - 1 = d.weekday
GROUP BY d.weekday, d.day_of_week_ru
