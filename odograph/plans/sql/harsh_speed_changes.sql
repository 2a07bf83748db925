-- uses: segments
SELECT event_id, vehicle_id, driver_id, event_timestamp, prev_speed_kmph, speed_kmph,
    (speed_kmph - prev_speed_kmph) / time_to_prev_secs AS kmph_per_sec,
    if(kmph_per_sec < 0, 'BRAKING', 'ACCELERATION') AS kind
FROM (
    SELECT *, lag(speed_kmph) OVER (PARTITION BY vehicle_id ORDER BY ping_no) AS prev_speed_kmph
    FROM segments
)
WHERE time_to_prev_secs BETWEEN 1 AND 5
  AND abs(speed_kmph - prev_speed_kmph) >= 10 * time_to_prev_secs
