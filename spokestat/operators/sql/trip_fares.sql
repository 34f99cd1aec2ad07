-- uses: trips, priced_trips
SELECT trip_id, starttime, usertype, tripduration, base_fare, season_factor, trip_revenue FROM priced_trips
