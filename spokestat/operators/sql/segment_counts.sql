-- uses: trips, priced_trips, bike_rollup, bike_usage_stats, usage_thresholds, classify_bikes
SELECT 'category' AS segment_kind, category AS segment, count(*) AS bikes FROM classify_bikes GROUP BY 2
UNION ALL
SELECT 'flavor', flavor, count(*) FROM classify_bikes GROUP BY 2
