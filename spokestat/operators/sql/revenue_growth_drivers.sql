-- uses: priced_trips
SELECT n.year, n.trips, n.revenue AS trip_revenue, n.revenue - o.revenue AS revenue_change,
  (n.trips - o.trips) * o.revenue / o.trips AS volume_effect, round(n.revenue - n.old_revenue, 2) AS tariff_effect,
  n.revenue - o.revenue - (n.trips - o.trips) * o.revenue / o.trips - round(n.revenue - n.old_revenue, 2) AS mix_effect
FROM (SELECT year(starttime)::INT AS year, count(*) AS trips, sum(trip_revenue) AS revenue,
        sum(CASE WHEN year(starttime) <> 2016 THEN trip_revenue
                 WHEN usertype = 'Customer' THEN season_factor * CASE WHEN m <= 30 THEN 7 WHEN m <= 60 THEN 9 WHEN m <= 90 THEN 13 ELSE 13 + 8 * ceil((m - 90) / 30) END
                 ELSE season_factor * CASE WHEN m <= 30 THEN 0 WHEN m <= 60 THEN 1.5 WHEN m <= 90 THEN 4.5 ELSE 4.5 + 6 * ceil((m - 90) / 30) END END) AS old_revenue
      FROM priced_trips GROUP BY ALL) n
JOIN (SELECT year(starttime)::INT + 1 AS year, count(*) AS trips, sum(trip_revenue) AS revenue FROM priced_trips GROUP BY ALL) o USING (year)
