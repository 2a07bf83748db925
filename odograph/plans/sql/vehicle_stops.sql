-- uses: ordered_pings
SELECT vehicle_id, min(event_timestamp) AS start_time, max(event_timestamp) AS end_time,
    date_diff('second', start_time, end_time) AS dwell_secs, count(*) AS ping_count,
    list(trip_id ORDER BY ping_no)[1] AS trip_id,
    arg_min(latitude, ping_no) AS latitude, arg_min(longitude, ping_no) AS longitude,
    count(*) FILTER (ignition_status = 'OFF') > 0 AS engine_off
FROM (
    SELECT *, ping_no - rank() OVER (PARTITION BY vehicle_id ORDER BY ping_no) AS island
    FROM ordered_pings
    WHERE speed_kmph = 0
)
GROUP BY vehicle_id, island
HAVING dwell_secs >= 300
