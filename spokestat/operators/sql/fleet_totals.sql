-- uses: unit_economics_report
SELECT count(*) AS bikes, sum(bike_price) AS total_investment, sum(profit) AS total_profit,
  CASE WHEN sum(bike_price) = 0 THEN NULL ELSE sum(profit) / sum(bike_price) * 100 END AS fleet_roi_pct,
  count(*) FILTER (WHERE profit > 0) AS profitable_bikes,
  (count(*) FILTER (WHERE profit > 0))::DOUBLE / count(*) * 100 AS profitable_pct
FROM unit_economics_report
