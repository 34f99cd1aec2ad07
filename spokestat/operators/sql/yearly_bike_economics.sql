-- uses: trips, priced_trips
SELECT * FROM (
WITH rollup AS (
  SELECT year(starttime)::INT AS year, bikeid, count(*) AS n, count(DISTINCT from_station_id) AS stations,
    round_even(avg(tripduration) * 100, 0) / 100 AS mean_duration, min(starttime) AS first_start, max(starttime) AS last_start,
    sum(trip_revenue) AS fares, count(*) FILTER (usertype = 'Subscriber') AS members,
    count(DISTINCT month(starttime)) FILTER (usertype = 'Subscriber') AS member_months
  FROM priced_trips WHERE bikeid IS NOT NULL GROUP BY ALL),
edges AS (
  SELECT year, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS q2, quantile_cont(n, 0.75) AS q3, quantile_cont(stations, 0.75) AS s3
  FROM rollup GROUP BY year),
classes AS (
  SELECT year + 1 AS year, bikeid,
    CASE WHEN n > q3 THEN 'Премиум (высокая нагрузка)' WHEN n > q2 THEN 'Стандарт (средняя нагрузка)'
         WHEN n > q1 THEN 'Эконом (низкая нагрузка)' ELSE 'Низкоиспользуемый' END AS category,
    CASE WHEN mean_duration > 1800 THEN 'Длинные поездки' WHEN stations > s3 THEN 'Межстанционный'
         WHEN round_even(members::DOUBLE / n * 100, 0) / 100 > 0.7 THEN 'Подписочный' ELSE 'Разнообразный' END AS flavor
  FROM rollup JOIN edges USING (year)),
terms(category, factor, bike_lifespan, rate) AS (VALUES
  ('Премиум (высокая нагрузка)', 1.2::DOUBLE, 1.5::DOUBLE, 0.20::DOUBLE), ('Стандарт (средняя нагрузка)', 1.0, 2.0, 0.15),
  ('Эконом (низкая нагрузка)', 0.8, 3.0, 0.10), ('Низкоиспользуемый', 0.6, 3.0, 0.10), ('Неизвестно', 1.0, 3.0, 0.10)),
bikes AS (
  SELECT year, bikeid AS bike_id, coalesce(c.category, 'Неизвестно') AS category, coalesce(c.flavor, 'Неизвестно') AS flavor,
    n AS total_trips, (epoch_us(last_start) - epoch_us(first_start)) // 86400000000 + 1 AS active_days, fares AS trip_revenue,
    members::DOUBLE / n * CASE WHEN members = 0 THEN 0 WHEN year BETWEEN 2013 AND 2015 THEN 75.0::DOUBLE
                               WHEN year BETWEEN 2016 AND 2019 THEN 9.95::DOUBLE * member_months ELSE 0 END AS subscription_revenue
  FROM rollup LEFT JOIN classes c USING (year, bikeid)),
priced AS (
  SELECT *, factor * 554.995::DOUBLE AS bike_price, trip_revenue + subscription_revenue AS total_revenue,
    bike_price / bike_lifespan * active_days / 365.25::DOUBLE AS depreciation_cost, total_trips * rate AS maintenance_cost,
    active_days / 6.0::DOUBLE AS insurance_cost, active_days / 10.0::DOUBLE AS storage_cost, total_revenue / 10 AS marketing_cost,
    depreciation_cost + maintenance_cost + insurance_cost + storage_cost + marketing_cost AS total_costs, total_revenue - total_costs AS profit
  FROM bikes JOIN terms USING (category))
SELECT year, bike_id, category, flavor, total_trips, active_days, bike_price, bike_lifespan, trip_revenue, subscription_revenue,
  total_revenue, depreciation_cost, maintenance_cost, insurance_cost, storage_cost, marketing_cost, total_costs, profit,
  CASE WHEN total_revenue > 0 THEN profit / total_revenue * 100 ELSE 0 END AS profit_margin, profit / bike_price * 100 AS roi_percent,
  total_trips / active_days AS trips_per_day, total_revenue / total_trips AS revenue_per_trip
FROM priced)
