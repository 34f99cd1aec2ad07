-- uses: merged_rides
SELECT ride_date, rideable_type, max(rides) AS peak_rides, arg_min(instant, struct_pack(fewer := -rides, instant := instant)) AS peak_at
FROM (SELECT i.ride_date, i.rideable_type, i.instant, count(*) AS rides
      FROM (SELECT started_at::DATE AS ride_date, rideable_type, started_at AS instant FROM merged_rides
            UNION SELECT ended_at::DATE, rideable_type, ended_at::DATE::TIMESTAMP FROM merged_rides) i
      JOIN (SELECT DISTINCT ride_id, rideable_type, started_at, ended_at FROM merged_rides) r
        ON r.rideable_type = i.rideable_type AND r.started_at <= i.instant AND r.ended_at > i.instant
      GROUP BY ALL)
GROUP BY ride_date, rideable_type
