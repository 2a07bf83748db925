-- uses: winning_copies
SELECT *,
    CASE
        WHEN vehicle_id IS NULL OR event_timestamp IS NULL OR latitude + longitude IS NULL
        THEN 'NULL_FIELD'
        WHEN speed_kmph IS NULL THEN 'NULL_SPEED'
        WHEN speed_kmph < 0 THEN 'NEGATIVE_SPEED'
        WHEN vehicle_id IN (SELECT vehicle_id FROM vehicles) THEN 'DUPLICATE'
        ELSE 'ORPHAN_VEHICLE'
    END AS reason
FROM (FROM telemetry_events EXCEPT ALL FROM winning_copies)
