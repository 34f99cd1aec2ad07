-- uses: unit_economics_report
SELECT scenario_id, bike_price, trips_factor, maintenance_cost_per_trip, profit,
  CASE WHEN bike_price = 0 THEN NULL ELSE profit / bike_price * 100 END AS roi
FROM (
  SELECT g.*, m.rpt * (m.trips * g.trips_factor)
    - (g.bike_price / 2.0 + (m.trips * g.trips_factor) * g.maintenance_cost_per_trip + 96.0) AS profit
  FROM scenario_grid g, (SELECT avg(total_trips) AS trips, avg(revenue_per_trip) AS rpt FROM unit_economics_report) m)
