-- uses: fact_anomaly_events, vehicle_directory
SELECT customer_id, anomaly_type,
    (row_number() OVER (
        PARTITION BY customer_id, anomaly_type
        ORDER BY anomaly_count DESC, high_count DESC, vehicle_id
    ))::INTEGER AS rank_no,
    vehicle_id, anomaly_count, high_count,
    anomaly_count / sum(anomaly_count) OVER (PARTITION BY customer_id, anomaly_type)
        AS customer_share
FROM (
    SELECT vehicle_id, anomaly_type, count(*) AS anomaly_count,
        count(*) FILTER (severity = 'HIGH') AS high_count
    FROM fact_anomaly_events
    GROUP BY ALL
)
LEFT JOIN vehicle_directory USING (vehicle_id)
QUALIFY rank_no <= 5
