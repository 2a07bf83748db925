SELECT vehicle_id, count(lead) AS ping_count,
    count(*) FILTER (lead > 5) AS ahead_count,
    max(lead) AS lead_secs,
    min(received_at) FILTER (lead > 5) AS first_ahead_at,
    max(received_at) FILTER (lead > 5) AS last_ahead_at
FROM (SELECT *, date_diff('second', received_at, event_timestamp) AS lead FROM telemetry_events)
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id
HAVING lead_secs > 5
