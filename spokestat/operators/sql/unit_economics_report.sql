-- uses: trips, priced_trips, bike_rollup, bike_usage_stats, usage_thresholds, classify_bikes
SELECT bike_id, category, flavor, total_trips, active_days, bike_price, bike_lifespan, trip_revenue,
  subscription_revenue, total_revenue, depreciation_cost, maintenance_cost, insurance_cost, storage_cost,
  marketing_cost, total_costs, profit,
  CASE WHEN total_revenue > 0 THEN profit / total_revenue * 100 ELSE 0.0 END AS profit_margin,
  CASE WHEN bike_price > 0 THEN profit / bike_price * 100 ELSE 0.0 END AS roi_percent,
  CASE WHEN active_days > 0 THEN total_trips::DOUBLE / active_days ELSE 0.0 END AS trips_per_day,
  CASE WHEN total_trips > 0 THEN total_revenue / total_trips ELSE 0.0 END AS revenue_per_trip
FROM (
  SELECT *, total_revenue - total_costs AS profit FROM (
    SELECT *, depreciation_cost + maintenance_cost + insurance_cost + storage_cost + marketing_cost AS total_costs FROM (
      SELECT *, total_revenue * 0.10::DOUBLE AS marketing_cost FROM (
        SELECT *, trip_revenue + subscription_revenue AS total_revenue,
          (bike_price / bike_lifespan) * (active_days / 365.25::DOUBLE) AS depreciation_cost,
          total_trips * rate AS maintenance_cost,
          5.0::DOUBLE * (active_days / 30.0::DOUBLE) AS insurance_cost,
          3.0::DOUBLE * (active_days / 30.0::DOUBLE) AS storage_cost
        FROM (
          SELECT r.bikeid AS bike_id, c.category, c.flavor, r.n AS total_trips,
            (epoch_us(r.last_start) - epoch_us(r.first_start)) // 86400000000 + 1 AS active_days,
            CASE c.category WHEN 'Премиум (высокая нагрузка)' THEN 1.2::DOUBLE WHEN 'Стандарт (средняя нагрузка)' THEN 1.0::DOUBLE
                            WHEN 'Эконом (низкая нагрузка)' THEN 0.8::DOUBLE ELSE 0.6::DOUBLE END
              * ((210.00::DOUBLE + 899.99::DOUBLE) / 2) AS bike_price,
            CASE c.category WHEN 'Премиум (высокая нагрузка)' THEN 1.5 WHEN 'Стандарт (средняя нагрузка)' THEN 2.0 ELSE 3.0 END::DOUBLE
              AS bike_lifespan,
            CASE c.category WHEN 'Премиум (высокая нагрузка)' THEN 0.20 WHEN 'Стандарт (средняя нагрузка)' THEN 0.15 ELSE 0.10 END::DOUBLE
              AS rate,
            r.trip_revenue,
            75.0::DOUBLE * r.early_years * (r.early_trips::DOUBLE / r.n)
              + 9.95::DOUBLE * r.late_months * (r.late_trips::DOUBLE / r.n) AS subscription_revenue
          FROM bike_rollup r JOIN classify_bikes c ON c.bikeid = r.bikeid)))))
