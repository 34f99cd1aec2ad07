-- uses: merged_rides
SELECT CASE WHEN month(started_at) IN (12, 1, 2) THEN 'Зима' WHEN month(started_at) IN (3, 4, 5) THEN 'Весна'
            WHEN month(started_at) IN (6, 7, 8) THEN 'Лето' ELSE 'Осень' END AS season_ru,
  count(*) AS rides, round_even(avg(ride_length_seconds) * 100, 0) / 100 AS avg_ride_length,
  round_even((count(*) FILTER (WHERE member_casual = 'member'))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS member_pct
FROM merged_rides GROUP BY 1
