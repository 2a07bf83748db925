-- uses: dim_date, daily_activity, vehicle_directory
SELECT date_id, vehicle_type, count(*) AS fleet_size,
    count(*) FILTER (total_distance_km >= 1) AS active_vehicles,
    count(*) FILTER (total_distance_km < 1) AS standing_vehicles,
    count(*) - count(total_distance_km) AS silent_vehicles,
    active_vehicles / fleet_size AS utilization
FROM (SELECT date_id, vehicle_id, vehicle_type FROM dim_date, vehicle_directory)
LEFT JOIN daily_activity USING (date_id, vehicle_id)
GROUP BY date_id, vehicle_type
