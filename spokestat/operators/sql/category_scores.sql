-- uses: unit_economics_report
SELECT 'Премиум (высокая нагрузка)' AS category, 'profit' AS metric, CAST(CASE WHEN (SELECT avg(profit) FROM unit_economics_report WHERE category = 'Премиум (высокая нагрузка)') IS NULL THEN NULL WHEN (SELECT max(profit) FROM unit_economics_report) > (SELECT min(profit) FROM unit_economics_report) THEN ((SELECT avg(profit) FROM unit_economics_report WHERE category = 'Премиум (высокая нагрузка)') - (SELECT min(profit) FROM unit_economics_report)) / ((SELECT max(profit) FROM unit_economics_report) - (SELECT min(profit) FROM unit_economics_report)) ELSE 0.5 END AS DOUBLE) AS score
UNION ALL
SELECT 'Премиум (высокая нагрузка)' AS category, 'roi_percent' AS metric, CAST(CASE WHEN (SELECT avg(roi_percent) FROM unit_economics_report WHERE category = 'Премиум (высокая нагрузка)') IS NULL THEN NULL WHEN (SELECT max(roi_percent) FROM unit_economics_report) > (SELECT min(roi_percent) FROM unit_economics_report) THEN ((SELECT avg(roi_percent) FROM unit_economics_report WHERE category = 'Премиум (высокая нагрузка)') - (SELECT min(roi_percent) FROM unit_economics_report)) / ((SELECT max(roi_percent) FROM unit_economics_report) - (SELECT min(roi_percent) FROM unit_economics_report)) ELSE 0.5 END AS DOUBLE) AS score
UNION ALL
SELECT 'Премиум (высокая нагрузка)' AS category, 'trips_per_day' AS metric, CAST(CASE WHEN (SELECT avg(trips_per_day) FROM unit_economics_report WHERE category = 'Премиум (высокая нагрузка)') IS NULL THEN NULL WHEN (SELECT max(trips_per_day) FROM unit_economics_report) > (SELECT min(trips_per_day) FROM unit_economics_report) THEN ((SELECT avg(trips_per_day) FROM unit_economics_report WHERE category = 'Премиум (высокая нагрузка)') - (SELECT min(trips_per_day) FROM unit_economics_report)) / ((SELECT max(trips_per_day) FROM unit_economics_report) - (SELECT min(trips_per_day) FROM unit_economics_report)) ELSE 0.5 END AS DOUBLE) AS score
UNION ALL
SELECT 'Премиум (высокая нагрузка)' AS category, 'revenue_per_trip' AS metric, CAST(CASE WHEN (SELECT avg(revenue_per_trip) FROM unit_economics_report WHERE category = 'Премиум (высокая нагрузка)') IS NULL THEN NULL WHEN (SELECT max(revenue_per_trip) FROM unit_economics_report) > (SELECT min(revenue_per_trip) FROM unit_economics_report) THEN ((SELECT avg(revenue_per_trip) FROM unit_economics_report WHERE category = 'Премиум (высокая нагрузка)') - (SELECT min(revenue_per_trip) FROM unit_economics_report)) / ((SELECT max(revenue_per_trip) FROM unit_economics_report) - (SELECT min(revenue_per_trip) FROM unit_economics_report)) ELSE 0.5 END AS DOUBLE) AS score
UNION ALL
SELECT 'Премиум (высокая нагрузка)' AS category, 'profit_margin' AS metric, CAST(CASE WHEN (SELECT avg(profit_margin) FROM unit_economics_report WHERE category = 'Премиум (высокая нагрузка)') IS NULL THEN NULL WHEN (SELECT max(profit_margin) FROM unit_economics_report) > (SELECT min(profit_margin) FROM unit_economics_report) THEN ((SELECT avg(profit_margin) FROM unit_economics_report WHERE category = 'Премиум (высокая нагрузка)') - (SELECT min(profit_margin) FROM unit_economics_report)) / ((SELECT max(profit_margin) FROM unit_economics_report) - (SELECT min(profit_margin) FROM unit_economics_report)) ELSE 0.5 END AS DOUBLE) AS score
UNION ALL
SELECT 'Стандарт (средняя нагрузка)' AS category, 'profit' AS metric, CAST(CASE WHEN (SELECT avg(profit) FROM unit_economics_report WHERE category = 'Стандарт (средняя нагрузка)') IS NULL THEN NULL WHEN (SELECT max(profit) FROM unit_economics_report) > (SELECT min(profit) FROM unit_economics_report) THEN ((SELECT avg(profit) FROM unit_economics_report WHERE category = 'Стандарт (средняя нагрузка)') - (SELECT min(profit) FROM unit_economics_report)) / ((SELECT max(profit) FROM unit_economics_report) - (SELECT min(profit) FROM unit_economics_report)) ELSE 0.5 END AS DOUBLE) AS score
UNION ALL
SELECT 'Стандарт (средняя нагрузка)' AS category, 'roi_percent' AS metric, CAST(CASE WHEN (SELECT avg(roi_percent) FROM unit_economics_report WHERE category = 'Стандарт (средняя нагрузка)') IS NULL THEN NULL WHEN (SELECT max(roi_percent) FROM unit_economics_report) > (SELECT min(roi_percent) FROM unit_economics_report) THEN ((SELECT avg(roi_percent) FROM unit_economics_report WHERE category = 'Стандарт (средняя нагрузка)') - (SELECT min(roi_percent) FROM unit_economics_report)) / ((SELECT max(roi_percent) FROM unit_economics_report) - (SELECT min(roi_percent) FROM unit_economics_report)) ELSE 0.5 END AS DOUBLE) AS score
UNION ALL
SELECT 'Стандарт (средняя нагрузка)' AS category, 'trips_per_day' AS metric, CAST(CASE WHEN (SELECT avg(trips_per_day) FROM unit_economics_report WHERE category = 'Стандарт (средняя нагрузка)') IS NULL THEN NULL WHEN (SELECT max(trips_per_day) FROM unit_economics_report) > (SELECT min(trips_per_day) FROM unit_economics_report) THEN ((SELECT avg(trips_per_day) FROM unit_economics_report WHERE category = 'Стандарт (средняя нагрузка)') - (SELECT min(trips_per_day) FROM unit_economics_report)) / ((SELECT max(trips_per_day) FROM unit_economics_report) - (SELECT min(trips_per_day) FROM unit_economics_report)) ELSE 0.5 END AS DOUBLE) AS score
UNION ALL
SELECT 'Стандарт (средняя нагрузка)' AS category, 'revenue_per_trip' AS metric, CAST(CASE WHEN (SELECT avg(revenue_per_trip) FROM unit_economics_report WHERE category = 'Стандарт (средняя нагрузка)') IS NULL THEN NULL WHEN (SELECT max(revenue_per_trip) FROM unit_economics_report) > (SELECT min(revenue_per_trip) FROM unit_economics_report) THEN ((SELECT avg(revenue_per_trip) FROM unit_economics_report WHERE category = 'Стандарт (средняя нагрузка)') - (SELECT min(revenue_per_trip) FROM unit_economics_report)) / ((SELECT max(revenue_per_trip) FROM unit_economics_report) - (SELECT min(revenue_per_trip) FROM unit_economics_report)) ELSE 0.5 END AS DOUBLE) AS score
UNION ALL
SELECT 'Стандарт (средняя нагрузка)' AS category, 'profit_margin' AS metric, CAST(CASE WHEN (SELECT avg(profit_margin) FROM unit_economics_report WHERE category = 'Стандарт (средняя нагрузка)') IS NULL THEN NULL WHEN (SELECT max(profit_margin) FROM unit_economics_report) > (SELECT min(profit_margin) FROM unit_economics_report) THEN ((SELECT avg(profit_margin) FROM unit_economics_report WHERE category = 'Стандарт (средняя нагрузка)') - (SELECT min(profit_margin) FROM unit_economics_report)) / ((SELECT max(profit_margin) FROM unit_economics_report) - (SELECT min(profit_margin) FROM unit_economics_report)) ELSE 0.5 END AS DOUBLE) AS score
UNION ALL
SELECT 'Эконом (низкая нагрузка)' AS category, 'profit' AS metric, CAST(CASE WHEN (SELECT avg(profit) FROM unit_economics_report WHERE category = 'Эконом (низкая нагрузка)') IS NULL THEN NULL WHEN (SELECT max(profit) FROM unit_economics_report) > (SELECT min(profit) FROM unit_economics_report) THEN ((SELECT avg(profit) FROM unit_economics_report WHERE category = 'Эконом (низкая нагрузка)') - (SELECT min(profit) FROM unit_economics_report)) / ((SELECT max(profit) FROM unit_economics_report) - (SELECT min(profit) FROM unit_economics_report)) ELSE 0.5 END AS DOUBLE) AS score
UNION ALL
SELECT 'Эконом (низкая нагрузка)' AS category, 'roi_percent' AS metric, CAST(CASE WHEN (SELECT avg(roi_percent) FROM unit_economics_report WHERE category = 'Эконом (низкая нагрузка)') IS NULL THEN NULL WHEN (SELECT max(roi_percent) FROM unit_economics_report) > (SELECT min(roi_percent) FROM unit_economics_report) THEN ((SELECT avg(roi_percent) FROM unit_economics_report WHERE category = 'Эконом (низкая нагрузка)') - (SELECT min(roi_percent) FROM unit_economics_report)) / ((SELECT max(roi_percent) FROM unit_economics_report) - (SELECT min(roi_percent) FROM unit_economics_report)) ELSE 0.5 END AS DOUBLE) AS score
UNION ALL
SELECT 'Эконом (низкая нагрузка)' AS category, 'trips_per_day' AS metric, CAST(CASE WHEN (SELECT avg(trips_per_day) FROM unit_economics_report WHERE category = 'Эконом (низкая нагрузка)') IS NULL THEN NULL WHEN (SELECT max(trips_per_day) FROM unit_economics_report) > (SELECT min(trips_per_day) FROM unit_economics_report) THEN ((SELECT avg(trips_per_day) FROM unit_economics_report WHERE category = 'Эконом (низкая нагрузка)') - (SELECT min(trips_per_day) FROM unit_economics_report)) / ((SELECT max(trips_per_day) FROM unit_economics_report) - (SELECT min(trips_per_day) FROM unit_economics_report)) ELSE 0.5 END AS DOUBLE) AS score
UNION ALL
SELECT 'Эконом (низкая нагрузка)' AS category, 'revenue_per_trip' AS metric, CAST(CASE WHEN (SELECT avg(revenue_per_trip) FROM unit_economics_report WHERE category = 'Эконом (низкая нагрузка)') IS NULL THEN NULL WHEN (SELECT max(revenue_per_trip) FROM unit_economics_report) > (SELECT min(revenue_per_trip) FROM unit_economics_report) THEN ((SELECT avg(revenue_per_trip) FROM unit_economics_report WHERE category = 'Эконом (низкая нагрузка)') - (SELECT min(revenue_per_trip) FROM unit_economics_report)) / ((SELECT max(revenue_per_trip) FROM unit_economics_report) - (SELECT min(revenue_per_trip) FROM unit_economics_report)) ELSE 0.5 END AS DOUBLE) AS score
UNION ALL
SELECT 'Эконом (низкая нагрузка)' AS category, 'profit_margin' AS metric, CAST(CASE WHEN (SELECT avg(profit_margin) FROM unit_economics_report WHERE category = 'Эконом (низкая нагрузка)') IS NULL THEN NULL WHEN (SELECT max(profit_margin) FROM unit_economics_report) > (SELECT min(profit_margin) FROM unit_economics_report) THEN ((SELECT avg(profit_margin) FROM unit_economics_report WHERE category = 'Эконом (низкая нагрузка)') - (SELECT min(profit_margin) FROM unit_economics_report)) / ((SELECT max(profit_margin) FROM unit_economics_report) - (SELECT min(profit_margin) FROM unit_economics_report)) ELSE 0.5 END AS DOUBLE) AS score
