-- uses: trips
SELECT trip_id, strftime(starttime, '%Y-%m-%d %H:%M:%S') AS start_datetime,
  strftime(stoptime, '%Y-%m-%d %H:%M:%S') AS stop_datetime,
  CASE WHEN s < 60 THEN printf('%d сек', s) WHEN s < 3600 THEN printf('%d мин %d сек', s // 60, s % 60)
       ELSE printf('%d ч %d мин', s // 3600, (s % 3600) // 60) END AS duration_readable
FROM (SELECT *, CAST(trunc(tripduration) AS BIGINT) AS s FROM trips)
