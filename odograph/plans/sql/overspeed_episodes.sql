-- uses: segments, vehicle_directory, speed_limits
WITH islands AS (
    SELECT *,
        ping_no - count(*) FILTER (time_to_prev_secs <= 300)
            OVER (PARTITION BY vehicle_id ORDER BY ping_no) AS island
    FROM segments
    JOIN vehicle_directory USING (vehicle_id)
    JOIN speed_limits USING (vehicle_type)
    WHERE speed_kmph > limit_kmph
)
SELECT vehicle_id, rank() OVER (PARTITION BY vehicle_id ORDER BY island) AS episode_no,
    list(driver_id ORDER BY ping_no)[1] AS driver_id,
    min(event_timestamp) AS start_time, max(event_timestamp) AS end_time,
    count(*) AS ping_count, limit_kmph, max(speed_kmph) AS max_speed,
    if(max_speed > limit_kmph * 12 // 10, 'HIGH', 'MEDIUM') AS severity
FROM islands
GROUP BY vehicle_id, limit_kmph, island
