-- uses: merged_rides
SELECT year_month, rideable_type, rides, 100.0 * rides / sum(rides) OVER (PARTITION BY year_month) AS share_pct
FROM (SELECT strftime(started_at, '%Y-%m') AS year_month, rideable_type, count(*) AS rides FROM merged_rides GROUP BY 1, 2)
