SELECT trip_id, starttime, stoptime, bikeid, tripduration, from_station_id, from_station_name, to_station_id,
  to_station_name, usertype, gender, birthyear
FROM legacy_trips WHERE starttime IS NOT NULL
