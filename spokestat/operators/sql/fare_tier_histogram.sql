-- uses: trips, priced_trips
SELECT CASE WHEN year(starttime) BETWEEN 2013 AND 2015 THEN '2013-2015' ELSE '2016-2019' END AS era, usertype,
       greatest(1, ceil(tripduration / 1800))::BIGINT AS block, count(*) AS trips, sum(trip_revenue) AS trip_revenue
FROM priced_trips GROUP BY ALL
