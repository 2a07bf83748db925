SELECT DISTINCT ON (event_id) * EXCLUDE (received_at)
FROM telemetry_events
ORDER BY event_id, event_timestamp, vehicle_id, driver_id, trip_id, latitude, longitude,
    speed_kmph, heading, gps_accuracy, ignition_status, battery_level
