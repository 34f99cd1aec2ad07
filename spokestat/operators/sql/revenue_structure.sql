-- uses: unit_economics_report
SELECT source, amount, CASE WHEN total = 0 THEN NULL ELSE 100.0 * amount / total END AS pct FROM (
  SELECT 'trips' AS source, sum(trip_revenue) AS amount, sum(trip_revenue) + sum(subscription_revenue) AS total FROM unit_economics_report
  UNION ALL
  SELECT 'subscriptions', sum(subscription_revenue), sum(trip_revenue) + sum(subscription_revenue) FROM unit_economics_report)
