-- uses: clean_telemetry
SELECT event_id, vehicle_id,
    ignition_status IS NOT DISTINCT FROM 'ON' AS is_running,
    is_running AND speed_kmph = 0 AS is_idle,
    ignition_status IS NOT DISTINCT FROM 'OFF' AND speed_kmph = 0 AS is_stopped,
    trip_id IS NOT NULL AS is_on_trip
FROM clean_telemetry
