-- uses: clean_telemetry
SELECT *,
    row_number() OVER (PARTITION BY vehicle_id ORDER BY event_timestamp, event_id) AS ping_no
FROM clean_telemetry
