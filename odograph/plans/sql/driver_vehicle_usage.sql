-- uses: segments
SELECT vehicle_id, driver_id,
    CASE
        WHEN driver_id IS NULL THEN 'NO_DRIVER'
        WHEN assigned IS NULL THEN 'UNKNOWN_DRIVER'
        WHEN list_contains(assigned, vehicle_id) THEN 'ASSIGNED'
        ELSE 'NOT_ASSIGNED'
    END AS assignment,
    count(*) AS ping_count, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
    ifnull(sum(dist_to_prev_km), 0) AS distance_km
FROM segments
LEFT JOIN (
    SELECT driver_id, list(vehicle_id) AS assigned FROM drivers GROUP BY ALL
) USING (driver_id)
GROUP BY ALL
