-- uses: resolved_plans, trip_actuals
SELECT trip_id,
    CASE
        WHEN plan.vehicle_id IS NULL THEN 'UNPLANNED'
        WHEN actual.vehicle_id IS NULL THEN 'NOT_DRIVEN'
        WHEN plan.vehicle_id = actual.vehicle_id THEN 'MATCHED'
        ELSE 'OTHER_VEHICLE'
    END AS outcome,
    plan.vehicle_id AS planned_vehicle_id, actual.vehicle_id AS actual_vehicle_id,
    origin_city, destination_city, status, planned_start, planned_end,
    actual_start, actual_end, actual_distance_km,
    date_diff('second', actual_start, actual_end) AS actual_secs,
    date_diff('second', planned_start, actual_start) AS start_delay_secs,
    date_diff('second', planned_end, actual_end) AS end_delay_secs
FROM resolved_plans AS plan
FULL JOIN trip_actuals AS actual USING (trip_id)
