-- uses: segments
SELECT vehicle_id, prev_ts AS gap_start, event_timestamp AS gap_end, time_to_prev_secs AS gap_secs,
    lag(trip_id) OVER track AS trip_id, prev_lat AS latitude, prev_lon AS longitude,
    raw_dist_km AS moved_km
FROM segments
WINDOW track AS (PARTITION BY vehicle_id ORDER BY ping_no)
QUALIFY time_to_prev_secs > 600 AND lag(ignition_status) OVER track = 'ON'
