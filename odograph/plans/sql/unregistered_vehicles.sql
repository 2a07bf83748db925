SELECT sender.*, (
    SELECT min(listed.vehicle_id) FROM vehicles AS listed
    WHERE translate(trim(listed.vehicle_id, ' '), letters, upper(letters))
        = translate(trim(sender.vehicle_id, ' '), letters, upper(letters))
) AS likely_vehicle_id
FROM (
    SELECT vehicle_id, count(*) AS ping_count,
        min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
    FROM telemetry_events
    ANTI JOIN vehicles USING (vehicle_id)
    WHERE vehicle_id IS NOT NULL
    GROUP BY vehicle_id
) AS sender, (SELECT 'abcdefghijklmnopqrstuvwxyz' AS letters)
