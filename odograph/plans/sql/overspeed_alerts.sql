-- uses: valid_pings, vehicle_directory, speed_limits
SELECT DISTINCT event_id, vehicle_id, event_timestamp, speed_kmph, limit_kmph,
    if(speed_kmph > limit_kmph * 12 // 10, 'HIGH', 'MEDIUM') AS severity
FROM valid_pings
JOIN vehicle_directory USING (vehicle_id)
JOIN speed_limits USING (vehicle_type)
WHERE speed_kmph > limit_kmph
