-- uses: unit_economics_report, average_bike
SELECT step, label, amount,
  CASE WHEN step IN (1, 9) THEN 0.0 ELSE coalesce(sum(amount) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) END AS bar_start,
  CASE WHEN step IN (1, 9) THEN 0.0 ELSE coalesce(sum(amount) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) END + amount AS bar_end
FROM (
  SELECT 1 AS step, 'Начальная стоимость' AS label, -bike_price AS amount FROM average_bike
  UNION ALL SELECT 2, 'Доход от поездок', trip_revenue FROM average_bike
  UNION ALL SELECT 3, 'Доход от подписок', subscription_revenue FROM average_bike
  UNION ALL SELECT 4, 'Амортизация', -depreciation_cost FROM average_bike
  UNION ALL SELECT 5, 'Обслуживание', -maintenance_cost FROM average_bike
  UNION ALL SELECT 6, 'Страховка', -insurance_cost FROM average_bike
  UNION ALL SELECT 7, 'Хранение', -storage_cost FROM average_bike
  UNION ALL SELECT 8, 'Маркетинг', -marketing_cost FROM average_bike
  UNION ALL SELECT 9, 'Итоговая прибыль', profit FROM average_bike)
