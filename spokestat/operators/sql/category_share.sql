-- uses: unit_economics_report
SELECT category, count(*) AS bikes, avg(profit) AS avg_profit, avg(roi_percent) AS avg_roi,
  100.0 * count(*) / (SELECT count(*) FROM unit_economics_report) AS fleet_pct
FROM unit_economics_report GROUP BY category
