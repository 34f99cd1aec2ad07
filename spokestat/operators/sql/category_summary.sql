-- uses: unit_economics_report
SELECT category, count(*) AS count,
  round_even(avg(profit) * 100, 0) / 100 AS avg_profit, round_even(median(profit) * 100, 0) / 100 AS median_profit,
  round_even(sum(profit) * 100, 0) / 100 AS total_profit, round_even(avg(profit_margin) * 100, 0) / 100 AS avg_margin,
  round_even(avg(roi_percent) * 100, 0) / 100 AS avg_roi, round_even(avg(trips_per_day) * 100, 0) / 100 AS avg_trips_per_day
FROM unit_economics_report GROUP BY category
