-- uses: trips, priced_trips, bike_rollup, bike_usage_stats, usage_thresholds, classify_bikes, unit_economics_report
SELECT * FROM (
WITH lives AS (
SELECT category, active_days, count(*) FILTER (gone) AS retired, count(*) FILTER (NOT gone) AS in_service
FROM (SELECT category, active_days, last_start < (SELECT max(last_start) FROM bike_rollup) - INTERVAL 90 DAY AS gone
      FROM unit_economics_report JOIN bike_rollup ON bikeid = bike_id)
GROUP BY category, active_days)
SELECT a.category, a.active_days, count(*) FILTER (b.active_days >= a.active_days) AS at_risk, a.retired, a.in_service,
  (SELECT coalesce(product(1 - p.retired / (SELECT count(*) FROM unit_economics_report u
                                           WHERE u.category = p.category AND u.active_days >= p.active_days)), 1)
   FROM lives p WHERE p.category = a.category AND p.active_days <= a.active_days) AS survival
FROM lives a JOIN unit_economics_report b ON b.category = a.category
GROUP BY ALL)
