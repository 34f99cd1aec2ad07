-- uses: unit_economics_report
SELECT count(*) FILTER (WHERE profit > 0) AS profitable_bikes,
  avg(CASE WHEN profit > 0 THEN bike_price / (profit / (active_days / 30.0)) END) AS avg_payback_months
FROM unit_economics_report
