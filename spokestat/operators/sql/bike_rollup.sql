-- uses: trips, priced_trips
SELECT bikeid, count(*) AS n, avg(tripduration) AS mean_duration, sum(tripduration) AS sum_duration,
  count(DISTINCT from_station_id) AS unique_stations,
  count(*) FILTER (WHERE usertype = 'Subscriber') AS subscriber_trips,
  min(starttime) AS first_start, max(starttime) AS last_start,
  sum(trip_revenue) AS trip_revenue,
  count(*) FILTER (WHERE usertype = 'Subscriber' AND year(starttime) BETWEEN 2013 AND 2015) AS early_trips,
  count(*) FILTER (WHERE usertype = 'Subscriber' AND year(starttime) BETWEEN 2016 AND 2019) AS late_trips,
  count(DISTINCT year(starttime)) FILTER (WHERE usertype = 'Subscriber' AND year(starttime) BETWEEN 2013 AND 2015) AS early_years,
  count(DISTINCT year(starttime) * 100 + month(starttime))
    FILTER (WHERE usertype = 'Subscriber' AND year(starttime) BETWEEN 2016 AND 2019) AS late_months
FROM priced_trips WHERE bikeid IS NOT NULL GROUP BY bikeid
