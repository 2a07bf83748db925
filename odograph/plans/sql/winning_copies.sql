-- uses: valid_pings
SELECT DISTINCT ON (event_id) *
FROM valid_pings
ORDER BY event_id, event_timestamp, vehicle_id, driver_id, trip_id, latitude, longitude,
    speed_kmph, heading, gps_accuracy, ignition_status, battery_level, received_at
