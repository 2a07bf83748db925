-- uses: clean_telemetry
SELECT vehicle_id, event_timestamp, event_id,
    row_number() OVER (ORDER BY event_timestamp, event_id) AS ping_no
FROM clean_telemetry
