-- uses: clean_telemetry, resolved_plans
SELECT event_id, ping.vehicle_id, event_timestamp,
    count(plan.trip_id) AS candidate_count,
    list(plan.trip_id ORDER BY planned_start DESC, plan.trip_id)[1] AS matched_trip_id
FROM clean_telemetry AS ping
LEFT JOIN resolved_plans AS plan
    ON plan.vehicle_id = ping.vehicle_id AND status IS DISTINCT FROM 'CANCELLED'
    AND planned_start <= event_timestamp AND event_timestamp < planned_end
WHERE ping.trip_id IS NULL
GROUP BY ALL
