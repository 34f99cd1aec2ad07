-- uses: trips
SELECT round_even((count(*) FILTER (WHERE gender = 'Male'))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS male_pct,
       round_even((count(*) FILTER (WHERE gender = 'Female'))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS female_pct
FROM trips
