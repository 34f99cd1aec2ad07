-- uses: trips, trip_labels, seasonality_report
SELECT * FROM seasonality_report ORDER BY trip_id LIMIT 1000
