-- uses: unit_economics_report
SELECT avg(profit) AS avg_profit, avg(profit_margin) AS avg_margin,
  (count(*) FILTER (WHERE profit > 0))::DOUBLE / count(*) * 100 AS profitable_pct
FROM unit_economics_report
