-- uses: segments
WITH labelled AS (
    SELECT *,
        CASE
            WHEN ignition_status = 'ON' THEN if(speed_kmph = 0, 'IDLE', 'MOVING')
            WHEN ignition_status = 'OFF' AND speed_kmph = 0 THEN 'STOPPED'
            ELSE 'OTHER'
        END AS state
    FROM segments
), islands AS (
    SELECT *, ping_no - rank() OVER (PARTITION BY vehicle_id, state ORDER BY ping_no) AS island
    FROM labelled
)
SELECT vehicle_id, rank() OVER (PARTITION BY vehicle_id ORDER BY min(ping_no)) AS interval_no,
    state, min(event_timestamp) AS start_time, max(event_timestamp) AS end_time,
    count(*) AS ping_count,
    ifnull(sum(time_to_prev_secs), 0)::BIGINT AS credited_secs,
    ifnull(sum(dist_to_prev_km), 0) AS distance_km
FROM islands
GROUP BY vehicle_id, state, island
