-- uses: trips, priced_trips
SELECT from_station_id, count(*) AS departures, count(DISTINCT bikeid) AS distinct_bikes, sum(trip_revenue) AS trip_revenue
FROM priced_trips GROUP BY 1
