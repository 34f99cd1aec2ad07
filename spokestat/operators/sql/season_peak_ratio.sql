-- uses: trips, trip_labels
SELECT arg_max(season_ru, n * 10 - season_pos) AS busiest_season, max(n) AS busiest_trips,
       arg_min(season_ru, n * 10 + season_pos) AS quietest_season, min(n) AS quietest_trips,
       max(n)::DOUBLE / min(n) AS peak_ratio
FROM (SELECT season_ru, season_pos, count(*) AS n FROM trip_labels GROUP BY ALL)
