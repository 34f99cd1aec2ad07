-- uses: trips, priced_trips
SELECT season_ru, trips, trip_revenue,
  CASE WHEN min(trip_revenue) OVER () = 0 THEN NULL ELSE trip_revenue / min(trip_revenue) OVER () END AS revenue_vs_min
FROM (
  SELECT CASE WHEN month(starttime) IN (12, 1, 2) THEN 'Зима' WHEN month(starttime) IN (3, 4, 5) THEN 'Весна'
              WHEN month(starttime) IN (6, 7, 8) THEN 'Лето' ELSE 'Осень' END AS season_ru,
    count(*) AS trips, sum(trip_revenue) AS trip_revenue
  FROM priced_trips GROUP BY 1)
