SELECT *
FROM telemetry_events
WHERE NOT (vehicle_id IS NULL OR event_timestamp IS NULL OR latitude + longitude IS NULL)
