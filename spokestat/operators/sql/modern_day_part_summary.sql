-- uses: merged_rides
SELECT CASE WHEN hour(started_at) BETWEEN 5 AND 11 THEN 'Утро (5:00-11:59)' WHEN hour(started_at) BETWEEN 12 AND 16 THEN 'День (12:00-16:59)'
            WHEN hour(started_at) BETWEEN 17 AND 21 THEN 'Вечер (17:00-21:59)' ELSE 'Ночь (22:00-4:59)' END AS time_period,
  member_casual, count(*) AS rides, round_even(avg(ride_length_seconds) * 100, 0) / 100 AS avg_ride_length
FROM merged_rides GROUP BY 1, 2
