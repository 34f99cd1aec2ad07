-- uses: unit_economics_report
SELECT e.category, q1, median, q3, iqr,
  min(profit) FILTER (WHERE profit >= q1 - 1.5 * iqr) AS lower_whisker,
  max(profit) FILTER (WHERE profit <= q3 + 1.5 * iqr) AS upper_whisker,
  count(*) FILTER (WHERE profit < q1 - 1.5 * iqr OR profit > q3 + 1.5 * iqr) AS outliers
FROM unit_economics_report e JOIN (
  SELECT category, quantile_cont(profit, 0.25) AS q1, quantile_cont(profit, 0.5) AS median, quantile_cont(profit, 0.75) AS q3,
    quantile_cont(profit, 0.75) - quantile_cont(profit, 0.25) AS iqr
  FROM unit_economics_report GROUP BY category) q ON q.category = e.category
GROUP BY e.category, q1, median, q3, iqr
