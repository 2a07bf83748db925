SELECT ping.*
FROM telemetry_events AS ping
SEMI JOIN vehicles USING (vehicle_id)
WHERE speed_kmph >= 0
  AND NOT (event_timestamp IS NULL OR latitude IS NULL OR longitude IS NULL)
