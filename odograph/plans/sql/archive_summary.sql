SELECT event_timestamp::DATE AS event_date,
    count(*) AS row_count,
    count(DISTINCT vehicle_id) AS vehicle_count,
    count(*) FILTER (received_at::DATE > event_timestamp::DATE) AS late_rows,
    max(received_at) AS last_received_at
FROM telemetry_events
GROUP BY ALL
