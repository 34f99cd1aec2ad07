-- uses: merged_rides
SELECT CAST(year(started_at) AS INTEGER) AS start_year, CAST(month(started_at) AS INTEGER) AS start_month, count(*) AS rides,
  round_even(avg(ride_length_seconds) * 100, 0) / 100 AS avg_ride_length,
  round_even((count(*) FILTER (WHERE member_casual = 'member'))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS member_pct
FROM merged_rides GROUP BY 1, 2
