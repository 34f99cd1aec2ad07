-- uses: trips
SELECT *, base_fare * season_factor AS trip_revenue FROM (
  SELECT *,
    CASE
      WHEN year(starttime) BETWEEN 2013 AND 2015 AND usertype = 'Customer' THEN
        CASE WHEN m <= 30 THEN 7.0 WHEN m <= 60 THEN 9.0 WHEN m <= 90 THEN 13.0 ELSE 13.0 + 8.0 * ceil((m - 90) / 30) END
      WHEN year(starttime) BETWEEN 2013 AND 2015 THEN
        CASE WHEN m <= 30 THEN 0.0 WHEN m <= 60 THEN 1.5 WHEN m <= 90 THEN 4.5 ELSE 4.5 + 6.0 * ceil((m - 90) / 30) END
      WHEN usertype = 'Customer' THEN
        CASE WHEN m <= 30 THEN 9.95 ELSE 9.95 + 3.0 * ceil((m - 30) / 30) END
      ELSE CASE WHEN m <= 180 THEN 0.0 ELSE 3.0 * ceil((m - 180) / 30) END
    END::DOUBLE AS base_fare,
    CASE WHEN month(starttime) IN (6, 7, 8) THEN 1.2 WHEN month(starttime) IN (12, 1, 2) THEN 0.8 ELSE 1.0 END::DOUBLE
      AS season_factor
  FROM (SELECT *, tripduration / 60.0 AS m FROM trips))
