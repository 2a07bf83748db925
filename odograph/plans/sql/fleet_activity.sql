-- uses: timely_pings, vehicle_directory
SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) - to_minutes(age) AS window_start,
    customer_id,
    count(DISTINCT vehicle_id) AS reporting_vehicles,
    count(DISTINCT vehicle_id) FILTER (speed_kmph > 0) AS moving_vehicles,
    max(speed_kmph) AS max_speed
FROM (SELECT *, unnest([0, 5, 10]) AS age FROM timely_pings)
LEFT JOIN vehicle_directory USING (vehicle_id)
GROUP BY ALL
