-- uses: vehicle_days
SELECT today.date_id, today.vehicle_id,
    count(*) FILTER (past.day > today.day - 7) AS days_7d,
    sum(past.total_distance_km) FILTER (past.day > today.day - 7) AS distance_7d_km,
    sum(past.idle_hours) FILTER (past.day > today.day - 7) AS idle_7d_hours,
    (sum(past.anomaly_count) FILTER (past.day > today.day - 7))::BIGINT AS anomalies_7d,
    sum(past.total_distance_km) AS odometer_km,
    max(past.total_distance_km) FILTER (past.day = today.day - 7) AS week_ago_km
FROM vehicle_days AS today
JOIN vehicle_days AS past ON past.vehicle_id = today.vehicle_id AND past.day <= today.day
GROUP BY ALL
