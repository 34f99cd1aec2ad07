-- uses: trips
SELECT trip_id, bikeid, starttime, CASE WHEN year(starttime) <= 2015 THEN '2013-2015' ELSE '2016-2019' END AS era
FROM trips WHERE usertype = 'Subscriber' AND year(starttime) BETWEEN 2013 AND 2019
