-- uses: segments, resolved_plans
SELECT date_id, ping.vehicle_id,
    ifnull(sum(dist_to_prev_km) FILTER (ping.trip_id IS NULL), 0) AS untagged_km,
    ifnull(sum(dist_to_prev_km) FILTER (ping.trip_id IS NOT NULL AND plan.trip_id IS NULL), 0)
        AS unplanned_km,
    ifnull(sum(dist_to_prev_km), 0) AS moving_km,
    min(event_timestamp) FILTER (plan.trip_id IS NULL) AS first_time,
    max(event_timestamp) FILTER (plan.trip_id IS NULL) AS last_time
FROM segments AS ping
LEFT JOIN resolved_plans AS plan ON plan.trip_id = ping.trip_id
WHERE speed_kmph > 0
GROUP BY ALL
HAVING first_time IS NOT NULL
