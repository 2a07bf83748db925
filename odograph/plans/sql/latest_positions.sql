-- uses: valid_pings
SELECT DISTINCT ON (vehicle_id) * EXCLUDE (received_at)
FROM valid_pings
ORDER BY vehicle_id, event_timestamp DESC, event_id, driver_id, trip_id, latitude, longitude,
    speed_kmph, heading, gps_accuracy, ignition_status, battery_level
