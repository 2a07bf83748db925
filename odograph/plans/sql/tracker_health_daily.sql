SELECT vehicle_id, received_at::DATE AS received_date,
    count(*) AS ping_count,
    count(*) - count(latitude + longitude) AS no_fix_count,
    count(*) FILTER (date_diff('second', event_timestamp, received_at) > 3600) AS late_count,
    max(date_diff('second', event_timestamp, received_at)) AS max_delay_secs,
    avg(gps_accuracy) AS avg_gps_accuracy,
    min(battery_level) AS min_battery_level
FROM telemetry_events
WHERE vehicle_id IS NOT NULL
GROUP BY ALL
