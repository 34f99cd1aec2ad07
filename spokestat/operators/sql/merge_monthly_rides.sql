-- uses: merged_rides
SELECT * FROM merged_rides
