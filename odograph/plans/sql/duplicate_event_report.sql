SELECT event_id,
    count(*) AS copy_count,
    count(DISTINCT (
        vehicle_id, driver_id, trip_id, event_timestamp, latitude, longitude, speed_kmph, heading,
        gps_accuracy, ignition_status, battery_level
    )) AS version_count,
    count(DISTINCT vehicle_id) AS vehicle_count,
    if(vehicle_count > 1, 'COLLISION', if(version_count > 1, 'CONFLICT', 'RESEND')) AS kind,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM telemetry_events
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
