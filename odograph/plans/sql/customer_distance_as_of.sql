-- uses: segments, dim_vehicle_history
SELECT date_id, customer_id, count(*) AS ping_count,
    count(DISTINCT ping.vehicle_id) AS vehicle_count,
    ifnull(sum(dist_to_prev_km), 0) AS distance_km
FROM segments AS ping
LEFT JOIN dim_vehicle_history AS period
    ON period.vehicle_id = ping.vehicle_id
    AND event_timestamp >= ifnull(valid_from, '-infinity')
    AND event_timestamp < ifnull(valid_to, 'infinity')
GROUP BY ALL
