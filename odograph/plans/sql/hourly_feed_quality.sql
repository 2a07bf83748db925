SELECT date_trunc('hour', received_at) AS received_hour,
    count(*) AS total_records,
    count(*) FILTER (
        ping.vehicle_id IS NULL OR event_timestamp IS NULL OR latitude + longitude IS NULL
    ) AS null_fields,
    count(*) - count(speed_kmph) AS null_speed,
    count(*) FILTER (speed_kmph < 0) AS negative_speed,
    count(ping.vehicle_id) - count(listed.vehicle_id) AS orphan_vehicles,
    count(*) FILTER (received_at > event_timestamp + INTERVAL 1 HOUR) AS late_records
FROM telemetry_events AS ping
LEFT JOIN (SELECT DISTINCT vehicle_id FROM vehicles) AS listed
    ON listed.vehicle_id = ping.vehicle_id
GROUP BY ALL
