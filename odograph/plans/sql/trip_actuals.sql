-- uses: segments
SELECT trip_id,
    list(vehicle_id ORDER BY event_timestamp, event_id)[1] AS vehicle_id,
    list(driver_id ORDER BY event_timestamp, event_id)[1] AS driver_id,
    min(event_timestamp) AS actual_start,
    max(event_timestamp) AS actual_end,
    round(ifnull(sum(dist_to_prev_km), 0) * 1000) / 1000 AS actual_distance_km,
    round(avg(speed_kmph) * 100) / 100 AS avg_speed,
    round(max(speed_kmph) * 100) / 100 AS max_speed,
    round(ifnull(
        sum(time_to_prev_secs) FILTER (speed_kmph = 0 AND ignition_status = 'ON'), 0
    ) / 60 * 100) / 100 AS idle_time_mins,
    count(*) FILTER (speed_kmph = 0 AND ignition_status = 'OFF') AS stoppage_count
FROM segments
GROUP BY trip_id
HAVING trip_id IS NOT NULL
