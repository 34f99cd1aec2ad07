-- uses: trips, trip_labels
SELECT CASE WHEN age_years IS NULL THEN NULL WHEN age_years < 18 THEN 'До 18 лет' WHEN age_years <= 24 THEN '18-24 года'
            WHEN age_years <= 34 THEN '25-34 года' WHEN age_years <= 44 THEN '35-44 года' WHEN age_years <= 54 THEN '45-54 года'
            WHEN age_years <= 64 THEN '55-64 года' ELSE '65+ лет' END AS age_group_ru,
  count(*) AS total_trips,
  round_even(avg(tripduration) * 100, 0) / 100 AS avg_duration,
  round_even(sum(is_sub)::DOUBLE / count(*) * 100 * 100, 0) / 100 AS subscriber_pct
FROM trip_labels GROUP BY 1
