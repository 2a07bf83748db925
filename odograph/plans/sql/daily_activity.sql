-- uses: segments
SELECT date_id, vehicle_id,
    round(ifnull(sum(dist_to_prev_km), 0) * 1000) / 1000 AS total_distance_km,
    round(ifnull(sum(engine_secs), 0) / 3600 * 1000) / 1000 AS running_hours,
    round(ifnull(sum(engine_secs) FILTER (speed_kmph = 0), 0) / 3600 * 1000) / 1000 AS idle_hours,
    round(avg(speed_kmph) * 100) / 100 AS avg_speed,
    round(max(speed_kmph) * 100) / 100 AS max_speed,
    count(DISTINCT trip_id) AS trip_count
FROM (SELECT *, if(ignition_status = 'ON', time_to_prev_secs, 0) AS engine_secs FROM segments)
GROUP BY ALL
