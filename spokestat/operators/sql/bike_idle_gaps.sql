-- uses: trips
SELECT bikeid, count(*) AS trips, max(gap) / 86400000000.0 AS longest_gap_days,
  count(*) FILTER (WHERE gap > 30 * 86400000000) AS long_gaps
FROM (SELECT bikeid, epoch_us(starttime) - epoch_us(lag(starttime) OVER (PARTITION BY bikeid ORDER BY starttime)) AS gap
      FROM trips WHERE bikeid IS NOT NULL)
GROUP BY bikeid
