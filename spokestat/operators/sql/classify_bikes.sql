-- uses: trips, priced_trips, bike_rollup, bike_usage_stats, usage_thresholds
SELECT s.*,
  CASE WHEN total_trips > trips_p75 THEN 'Премиум (высокая нагрузка)' WHEN total_trips > trips_p50 THEN 'Стандарт (средняя нагрузка)'
       WHEN total_trips > trips_p25 THEN 'Эконом (низкая нагрузка)' ELSE 'Низкоиспользуемый' END AS category,
  CASE WHEN avg_duration > 1800 THEN 'Длинные поездки' WHEN unique_stations > stations_p75 THEN 'Межстанционный'
       WHEN subscriber_ratio > 0.7 THEN 'Подписочный' ELSE 'Разнообразный' END AS flavor
FROM bike_usage_stats s, usage_thresholds
