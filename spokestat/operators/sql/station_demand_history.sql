-- uses: trips, merged_rides, unified_trip_history
SELECT * FROM (
WITH RECURSIVE named AS (
  SELECT *, era || start_station_id AS id, lower(trim(start_station_name)) AS name FROM unified_trip_history
  WHERE start_station_id IS NOT NULL AND trim(start_station_name) <> ''),
pairs AS (SELECT DISTINCT id, name FROM named),
linked AS (SELECT DISTINCT a.name, b.name AS other FROM pairs a JOIN pairs b USING (id)),
reached AS (SELECT name, other FROM linked UNION SELECT r.name, l.other FROM reached r JOIN linked l ON r.other = l.name),
stations AS (SELECT name, min(other) AS station FROM reached GROUP BY name),
ids AS (SELECT station, count(DISTINCT id) FILTER (id LIKE 'legacy%') AS legacy_ids, count(DISTINCT id) FILTER (id LIKE 'modern%') AS modern_ids
        FROM pairs JOIN stations USING (name) GROUP BY station)
SELECT station, start_year, legacy_ids, modern_ids, count(*) AS departures, count(*) FILTER (rider = 'member') AS member_departures
FROM named JOIN stations USING (name) JOIN ids USING (station) GROUP BY ALL)
