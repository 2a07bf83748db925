-- uses: clean_telemetry
SELECT *, greatest(total_records - null_fields - negative_speed - orphans - kept, 0) AS duplicates
FROM (
    SELECT count(*) AS total_records,
        count(*) FILTER (
            vehicle_id IS NULL OR event_timestamp IS NULL OR latitude + longitude IS NULL
        ) AS null_fields,
        count(*) FILTER (speed_kmph < 0) AS negative_speed,
        count(vehicle_id) FILTER (vehicle_id <> ALL (SELECT vehicle_id FROM vehicles)) AS orphans,
        (SELECT count(*) FROM clean_telemetry) AS kept
    FROM telemetry_events
)
