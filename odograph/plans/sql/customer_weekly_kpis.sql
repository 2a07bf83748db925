-- uses: vehicle_days
SELECT *,
    idle_hours / nullif(running_hours, 0) AS idle_share,
    100 * anomaly_count / nullif(distance_km, 0) AS anomalies_per_100km
FROM (
    SELECT customer_id, date_trunc('week', day)::DATE AS week_start, customer_name,
        count(DISTINCT vehicle_id) AS vehicle_count, count(*) AS vehicle_days,
        sum(total_distance_km) AS distance_km, sum(running_hours) AS running_hours,
        sum(idle_hours) AS idle_hours, sum(anomaly_count)::BIGINT AS anomaly_count
    FROM vehicle_days
    GROUP BY ALL
)
