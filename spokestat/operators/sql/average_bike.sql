-- uses: unit_economics_report
SELECT avg(total_trips) AS total_trips, avg(active_days) AS active_days, avg(bike_price) AS bike_price,
  avg(bike_lifespan) AS bike_lifespan, avg(trip_revenue) AS trip_revenue, avg(subscription_revenue) AS subscription_revenue,
  avg(total_revenue) AS total_revenue, avg(depreciation_cost) AS depreciation_cost, avg(maintenance_cost) AS maintenance_cost,
  avg(insurance_cost) AS insurance_cost, avg(storage_cost) AS storage_cost, avg(marketing_cost) AS marketing_cost,
  avg(total_costs) AS total_costs, avg(profit) AS profit, avg(profit_margin) AS profit_margin, avg(roi_percent) AS roi_percent,
  avg(trips_per_day) AS trips_per_day, avg(revenue_per_trip) AS revenue_per_trip
FROM unit_economics_report
