-- uses: fact_anomaly_events
SELECT date_id, vehicle_id, count(*) AS anomaly_count FROM fact_anomaly_events GROUP BY ALL
