-- uses: trips
SELECT station_id, h::INT AS hour, active_days, count(*) FILTER (is_departure AND hour(moved_at) = h) AS departures,
       count(*) FILTER (NOT is_departure AND hour(moved_at) = h) AS arrivals, (arrivals - departures) / active_days AS mean_net_inflow
FROM (SELECT *, count(DISTINCT moved_at::DATE) OVER (PARTITION BY station_id) AS active_days
      FROM (SELECT from_station_id AS station_id, starttime AS moved_at, true AS is_departure FROM trips
            UNION ALL SELECT to_station_id, coalesce(stoptime, starttime), false FROM trips)), range(24) AS hours(h)
GROUP BY station_id, h, active_days
