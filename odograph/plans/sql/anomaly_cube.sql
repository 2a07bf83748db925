-- uses: fact_anomaly_events, vehicle_directory
SELECT grouping(industry, vehicle_type, anomaly_type, severity)::INTEGER AS total_mask,
    industry, vehicle_type, anomaly_type, severity,
    count(*) AS anomaly_count, count(DISTINCT vehicle_id) AS vehicle_count,
    sum(duration_secs)::BIGINT AS duration_secs
FROM fact_anomaly_events
LEFT JOIN vehicle_directory USING (vehicle_id)
GROUP BY CUBE (industry, vehicle_type, anomaly_type, severity)
HAVING count(*) > 0
