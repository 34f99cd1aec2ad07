-- uses: unit_economics_report
SELECT 'total_trips' AS metric_a, 'total_trips' AS metric_b, CAST(CASE WHEN stddev_samp(total_trips) > 0 THEN 1.0 END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_trips' AS metric_a, 'bike_price' AS metric_b, CAST(CASE WHEN stddev_samp(total_trips) > 0 AND stddev_samp(bike_price) > 0 THEN covar_samp(total_trips, bike_price) / (stddev_samp(total_trips) * stddev_samp(bike_price)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_trips' AS metric_a, 'total_revenue' AS metric_b, CAST(CASE WHEN stddev_samp(total_trips) > 0 AND stddev_samp(total_revenue) > 0 THEN covar_samp(total_trips, total_revenue) / (stddev_samp(total_trips) * stddev_samp(total_revenue)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_trips' AS metric_a, 'total_costs' AS metric_b, CAST(CASE WHEN stddev_samp(total_trips) > 0 AND stddev_samp(total_costs) > 0 THEN covar_samp(total_trips, total_costs) / (stddev_samp(total_trips) * stddev_samp(total_costs)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_trips' AS metric_a, 'profit' AS metric_b, CAST(CASE WHEN stddev_samp(total_trips) > 0 AND stddev_samp(profit) > 0 THEN covar_samp(total_trips, profit) / (stddev_samp(total_trips) * stddev_samp(profit)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_trips' AS metric_a, 'profit_margin' AS metric_b, CAST(CASE WHEN stddev_samp(total_trips) > 0 AND stddev_samp(profit_margin) > 0 THEN covar_samp(total_trips, profit_margin) / (stddev_samp(total_trips) * stddev_samp(profit_margin)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_trips' AS metric_a, 'roi_percent' AS metric_b, CAST(CASE WHEN stddev_samp(total_trips) > 0 AND stddev_samp(roi_percent) > 0 THEN covar_samp(total_trips, roi_percent) / (stddev_samp(total_trips) * stddev_samp(roi_percent)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_trips' AS metric_a, 'trips_per_day' AS metric_b, CAST(CASE WHEN stddev_samp(total_trips) > 0 AND stddev_samp(trips_per_day) > 0 THEN covar_samp(total_trips, trips_per_day) / (stddev_samp(total_trips) * stddev_samp(trips_per_day)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'bike_price' AS metric_a, 'total_trips' AS metric_b, CAST(CASE WHEN stddev_samp(bike_price) > 0 AND stddev_samp(total_trips) > 0 THEN covar_samp(bike_price, total_trips) / (stddev_samp(bike_price) * stddev_samp(total_trips)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'bike_price' AS metric_a, 'bike_price' AS metric_b, CAST(CASE WHEN stddev_samp(bike_price) > 0 THEN 1.0 END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'bike_price' AS metric_a, 'total_revenue' AS metric_b, CAST(CASE WHEN stddev_samp(bike_price) > 0 AND stddev_samp(total_revenue) > 0 THEN covar_samp(bike_price, total_revenue) / (stddev_samp(bike_price) * stddev_samp(total_revenue)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'bike_price' AS metric_a, 'total_costs' AS metric_b, CAST(CASE WHEN stddev_samp(bike_price) > 0 AND stddev_samp(total_costs) > 0 THEN covar_samp(bike_price, total_costs) / (stddev_samp(bike_price) * stddev_samp(total_costs)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'bike_price' AS metric_a, 'profit' AS metric_b, CAST(CASE WHEN stddev_samp(bike_price) > 0 AND stddev_samp(profit) > 0 THEN covar_samp(bike_price, profit) / (stddev_samp(bike_price) * stddev_samp(profit)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'bike_price' AS metric_a, 'profit_margin' AS metric_b, CAST(CASE WHEN stddev_samp(bike_price) > 0 AND stddev_samp(profit_margin) > 0 THEN covar_samp(bike_price, profit_margin) / (stddev_samp(bike_price) * stddev_samp(profit_margin)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'bike_price' AS metric_a, 'roi_percent' AS metric_b, CAST(CASE WHEN stddev_samp(bike_price) > 0 AND stddev_samp(roi_percent) > 0 THEN covar_samp(bike_price, roi_percent) / (stddev_samp(bike_price) * stddev_samp(roi_percent)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'bike_price' AS metric_a, 'trips_per_day' AS metric_b, CAST(CASE WHEN stddev_samp(bike_price) > 0 AND stddev_samp(trips_per_day) > 0 THEN covar_samp(bike_price, trips_per_day) / (stddev_samp(bike_price) * stddev_samp(trips_per_day)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_revenue' AS metric_a, 'total_trips' AS metric_b, CAST(CASE WHEN stddev_samp(total_revenue) > 0 AND stddev_samp(total_trips) > 0 THEN covar_samp(total_revenue, total_trips) / (stddev_samp(total_revenue) * stddev_samp(total_trips)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_revenue' AS metric_a, 'bike_price' AS metric_b, CAST(CASE WHEN stddev_samp(total_revenue) > 0 AND stddev_samp(bike_price) > 0 THEN covar_samp(total_revenue, bike_price) / (stddev_samp(total_revenue) * stddev_samp(bike_price)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_revenue' AS metric_a, 'total_revenue' AS metric_b, CAST(CASE WHEN stddev_samp(total_revenue) > 0 THEN 1.0 END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_revenue' AS metric_a, 'total_costs' AS metric_b, CAST(CASE WHEN stddev_samp(total_revenue) > 0 AND stddev_samp(total_costs) > 0 THEN covar_samp(total_revenue, total_costs) / (stddev_samp(total_revenue) * stddev_samp(total_costs)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_revenue' AS metric_a, 'profit' AS metric_b, CAST(CASE WHEN stddev_samp(total_revenue) > 0 AND stddev_samp(profit) > 0 THEN covar_samp(total_revenue, profit) / (stddev_samp(total_revenue) * stddev_samp(profit)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_revenue' AS metric_a, 'profit_margin' AS metric_b, CAST(CASE WHEN stddev_samp(total_revenue) > 0 AND stddev_samp(profit_margin) > 0 THEN covar_samp(total_revenue, profit_margin) / (stddev_samp(total_revenue) * stddev_samp(profit_margin)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_revenue' AS metric_a, 'roi_percent' AS metric_b, CAST(CASE WHEN stddev_samp(total_revenue) > 0 AND stddev_samp(roi_percent) > 0 THEN covar_samp(total_revenue, roi_percent) / (stddev_samp(total_revenue) * stddev_samp(roi_percent)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_revenue' AS metric_a, 'trips_per_day' AS metric_b, CAST(CASE WHEN stddev_samp(total_revenue) > 0 AND stddev_samp(trips_per_day) > 0 THEN covar_samp(total_revenue, trips_per_day) / (stddev_samp(total_revenue) * stddev_samp(trips_per_day)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_costs' AS metric_a, 'total_trips' AS metric_b, CAST(CASE WHEN stddev_samp(total_costs) > 0 AND stddev_samp(total_trips) > 0 THEN covar_samp(total_costs, total_trips) / (stddev_samp(total_costs) * stddev_samp(total_trips)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_costs' AS metric_a, 'bike_price' AS metric_b, CAST(CASE WHEN stddev_samp(total_costs) > 0 AND stddev_samp(bike_price) > 0 THEN covar_samp(total_costs, bike_price) / (stddev_samp(total_costs) * stddev_samp(bike_price)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_costs' AS metric_a, 'total_revenue' AS metric_b, CAST(CASE WHEN stddev_samp(total_costs) > 0 AND stddev_samp(total_revenue) > 0 THEN covar_samp(total_costs, total_revenue) / (stddev_samp(total_costs) * stddev_samp(total_revenue)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_costs' AS metric_a, 'total_costs' AS metric_b, CAST(CASE WHEN stddev_samp(total_costs) > 0 THEN 1.0 END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_costs' AS metric_a, 'profit' AS metric_b, CAST(CASE WHEN stddev_samp(total_costs) > 0 AND stddev_samp(profit) > 0 THEN covar_samp(total_costs, profit) / (stddev_samp(total_costs) * stddev_samp(profit)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_costs' AS metric_a, 'profit_margin' AS metric_b, CAST(CASE WHEN stddev_samp(total_costs) > 0 AND stddev_samp(profit_margin) > 0 THEN covar_samp(total_costs, profit_margin) / (stddev_samp(total_costs) * stddev_samp(profit_margin)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_costs' AS metric_a, 'roi_percent' AS metric_b, CAST(CASE WHEN stddev_samp(total_costs) > 0 AND stddev_samp(roi_percent) > 0 THEN covar_samp(total_costs, roi_percent) / (stddev_samp(total_costs) * stddev_samp(roi_percent)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'total_costs' AS metric_a, 'trips_per_day' AS metric_b, CAST(CASE WHEN stddev_samp(total_costs) > 0 AND stddev_samp(trips_per_day) > 0 THEN covar_samp(total_costs, trips_per_day) / (stddev_samp(total_costs) * stddev_samp(trips_per_day)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit' AS metric_a, 'total_trips' AS metric_b, CAST(CASE WHEN stddev_samp(profit) > 0 AND stddev_samp(total_trips) > 0 THEN covar_samp(profit, total_trips) / (stddev_samp(profit) * stddev_samp(total_trips)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit' AS metric_a, 'bike_price' AS metric_b, CAST(CASE WHEN stddev_samp(profit) > 0 AND stddev_samp(bike_price) > 0 THEN covar_samp(profit, bike_price) / (stddev_samp(profit) * stddev_samp(bike_price)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit' AS metric_a, 'total_revenue' AS metric_b, CAST(CASE WHEN stddev_samp(profit) > 0 AND stddev_samp(total_revenue) > 0 THEN covar_samp(profit, total_revenue) / (stddev_samp(profit) * stddev_samp(total_revenue)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit' AS metric_a, 'total_costs' AS metric_b, CAST(CASE WHEN stddev_samp(profit) > 0 AND stddev_samp(total_costs) > 0 THEN covar_samp(profit, total_costs) / (stddev_samp(profit) * stddev_samp(total_costs)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit' AS metric_a, 'profit' AS metric_b, CAST(CASE WHEN stddev_samp(profit) > 0 THEN 1.0 END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit' AS metric_a, 'profit_margin' AS metric_b, CAST(CASE WHEN stddev_samp(profit) > 0 AND stddev_samp(profit_margin) > 0 THEN covar_samp(profit, profit_margin) / (stddev_samp(profit) * stddev_samp(profit_margin)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit' AS metric_a, 'roi_percent' AS metric_b, CAST(CASE WHEN stddev_samp(profit) > 0 AND stddev_samp(roi_percent) > 0 THEN covar_samp(profit, roi_percent) / (stddev_samp(profit) * stddev_samp(roi_percent)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit' AS metric_a, 'trips_per_day' AS metric_b, CAST(CASE WHEN stddev_samp(profit) > 0 AND stddev_samp(trips_per_day) > 0 THEN covar_samp(profit, trips_per_day) / (stddev_samp(profit) * stddev_samp(trips_per_day)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit_margin' AS metric_a, 'total_trips' AS metric_b, CAST(CASE WHEN stddev_samp(profit_margin) > 0 AND stddev_samp(total_trips) > 0 THEN covar_samp(profit_margin, total_trips) / (stddev_samp(profit_margin) * stddev_samp(total_trips)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit_margin' AS metric_a, 'bike_price' AS metric_b, CAST(CASE WHEN stddev_samp(profit_margin) > 0 AND stddev_samp(bike_price) > 0 THEN covar_samp(profit_margin, bike_price) / (stddev_samp(profit_margin) * stddev_samp(bike_price)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit_margin' AS metric_a, 'total_revenue' AS metric_b, CAST(CASE WHEN stddev_samp(profit_margin) > 0 AND stddev_samp(total_revenue) > 0 THEN covar_samp(profit_margin, total_revenue) / (stddev_samp(profit_margin) * stddev_samp(total_revenue)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit_margin' AS metric_a, 'total_costs' AS metric_b, CAST(CASE WHEN stddev_samp(profit_margin) > 0 AND stddev_samp(total_costs) > 0 THEN covar_samp(profit_margin, total_costs) / (stddev_samp(profit_margin) * stddev_samp(total_costs)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit_margin' AS metric_a, 'profit' AS metric_b, CAST(CASE WHEN stddev_samp(profit_margin) > 0 AND stddev_samp(profit) > 0 THEN covar_samp(profit_margin, profit) / (stddev_samp(profit_margin) * stddev_samp(profit)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit_margin' AS metric_a, 'profit_margin' AS metric_b, CAST(CASE WHEN stddev_samp(profit_margin) > 0 THEN 1.0 END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit_margin' AS metric_a, 'roi_percent' AS metric_b, CAST(CASE WHEN stddev_samp(profit_margin) > 0 AND stddev_samp(roi_percent) > 0 THEN covar_samp(profit_margin, roi_percent) / (stddev_samp(profit_margin) * stddev_samp(roi_percent)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'profit_margin' AS metric_a, 'trips_per_day' AS metric_b, CAST(CASE WHEN stddev_samp(profit_margin) > 0 AND stddev_samp(trips_per_day) > 0 THEN covar_samp(profit_margin, trips_per_day) / (stddev_samp(profit_margin) * stddev_samp(trips_per_day)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'roi_percent' AS metric_a, 'total_trips' AS metric_b, CAST(CASE WHEN stddev_samp(roi_percent) > 0 AND stddev_samp(total_trips) > 0 THEN covar_samp(roi_percent, total_trips) / (stddev_samp(roi_percent) * stddev_samp(total_trips)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'roi_percent' AS metric_a, 'bike_price' AS metric_b, CAST(CASE WHEN stddev_samp(roi_percent) > 0 AND stddev_samp(bike_price) > 0 THEN covar_samp(roi_percent, bike_price) / (stddev_samp(roi_percent) * stddev_samp(bike_price)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'roi_percent' AS metric_a, 'total_revenue' AS metric_b, CAST(CASE WHEN stddev_samp(roi_percent) > 0 AND stddev_samp(total_revenue) > 0 THEN covar_samp(roi_percent, total_revenue) / (stddev_samp(roi_percent) * stddev_samp(total_revenue)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'roi_percent' AS metric_a, 'total_costs' AS metric_b, CAST(CASE WHEN stddev_samp(roi_percent) > 0 AND stddev_samp(total_costs) > 0 THEN covar_samp(roi_percent, total_costs) / (stddev_samp(roi_percent) * stddev_samp(total_costs)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'roi_percent' AS metric_a, 'profit' AS metric_b, CAST(CASE WHEN stddev_samp(roi_percent) > 0 AND stddev_samp(profit) > 0 THEN covar_samp(roi_percent, profit) / (stddev_samp(roi_percent) * stddev_samp(profit)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'roi_percent' AS metric_a, 'profit_margin' AS metric_b, CAST(CASE WHEN stddev_samp(roi_percent) > 0 AND stddev_samp(profit_margin) > 0 THEN covar_samp(roi_percent, profit_margin) / (stddev_samp(roi_percent) * stddev_samp(profit_margin)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'roi_percent' AS metric_a, 'roi_percent' AS metric_b, CAST(CASE WHEN stddev_samp(roi_percent) > 0 THEN 1.0 END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'roi_percent' AS metric_a, 'trips_per_day' AS metric_b, CAST(CASE WHEN stddev_samp(roi_percent) > 0 AND stddev_samp(trips_per_day) > 0 THEN covar_samp(roi_percent, trips_per_day) / (stddev_samp(roi_percent) * stddev_samp(trips_per_day)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'trips_per_day' AS metric_a, 'total_trips' AS metric_b, CAST(CASE WHEN stddev_samp(trips_per_day) > 0 AND stddev_samp(total_trips) > 0 THEN covar_samp(trips_per_day, total_trips) / (stddev_samp(trips_per_day) * stddev_samp(total_trips)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'trips_per_day' AS metric_a, 'bike_price' AS metric_b, CAST(CASE WHEN stddev_samp(trips_per_day) > 0 AND stddev_samp(bike_price) > 0 THEN covar_samp(trips_per_day, bike_price) / (stddev_samp(trips_per_day) * stddev_samp(bike_price)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'trips_per_day' AS metric_a, 'total_revenue' AS metric_b, CAST(CASE WHEN stddev_samp(trips_per_day) > 0 AND stddev_samp(total_revenue) > 0 THEN covar_samp(trips_per_day, total_revenue) / (stddev_samp(trips_per_day) * stddev_samp(total_revenue)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'trips_per_day' AS metric_a, 'total_costs' AS metric_b, CAST(CASE WHEN stddev_samp(trips_per_day) > 0 AND stddev_samp(total_costs) > 0 THEN covar_samp(trips_per_day, total_costs) / (stddev_samp(trips_per_day) * stddev_samp(total_costs)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'trips_per_day' AS metric_a, 'profit' AS metric_b, CAST(CASE WHEN stddev_samp(trips_per_day) > 0 AND stddev_samp(profit) > 0 THEN covar_samp(trips_per_day, profit) / (stddev_samp(trips_per_day) * stddev_samp(profit)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'trips_per_day' AS metric_a, 'profit_margin' AS metric_b, CAST(CASE WHEN stddev_samp(trips_per_day) > 0 AND stddev_samp(profit_margin) > 0 THEN covar_samp(trips_per_day, profit_margin) / (stddev_samp(trips_per_day) * stddev_samp(profit_margin)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'trips_per_day' AS metric_a, 'roi_percent' AS metric_b, CAST(CASE WHEN stddev_samp(trips_per_day) > 0 AND stddev_samp(roi_percent) > 0 THEN covar_samp(trips_per_day, roi_percent) / (stddev_samp(trips_per_day) * stddev_samp(roi_percent)) END AS DOUBLE) AS correlation FROM unit_economics_report
UNION ALL
SELECT 'trips_per_day' AS metric_a, 'trips_per_day' AS metric_b, CAST(CASE WHEN stddev_samp(trips_per_day) > 0 THEN 1.0 END AS DOUBLE) AS correlation FROM unit_economics_report
