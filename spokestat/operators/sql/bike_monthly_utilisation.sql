-- uses: trips
SELECT bikeid, strftime(starttime, '%Y-%m') AS year_month, count(*) AS trips, sum(tripduration) AS ride_seconds,
  count(DISTINCT CAST(starttime AS DATE)) AS days_used
FROM trips WHERE bikeid IS NOT NULL GROUP BY 1, 2
