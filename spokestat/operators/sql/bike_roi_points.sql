-- uses: unit_economics_report
SELECT bike_id, total_trips, roi_percent,
  CAST((SELECT count(DISTINCT c2.category) FROM unit_economics_report c2 WHERE c2.category < e.category) AS INTEGER)
    AS category_code
FROM unit_economics_report e
