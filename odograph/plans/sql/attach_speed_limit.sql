-- uses: clean_telemetry, speed_limits
SELECT ping.*, limit_kmph
FROM clean_telemetry AS ping
JOIN vehicles USING (vehicle_id)
JOIN speed_limits USING (vehicle_type)
