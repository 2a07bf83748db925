-- uses: dim_driver, fact_anomaly_events, fact_trip_summary
SELECT table_name,
    count(lapsed) AS rows_before,
    count(*) FILTER (lapsed) AS erased_rows,
    count(lapsed) FILTER (NOT lapsed OR table_name <> 'dim_driver') AS rows_after,
    count(driver_id) FILTER (NOT lapsed) AS rows_with_driver,
    count(DISTINCT driver_id) FILTER (NOT lapsed) AS driver_count
FROM (
    VALUES ('telemetry_events'), ('dim_driver'), ('fact_anomaly_events'), ('fact_trip_summary')
) AS stored(table_name)
LEFT JOIN (
    SELECT *, driver_id IS NOT NULL AND NOT EXISTS (
        FROM telemetry_events AS ping
        WHERE ping.driver_id = named.driver_id AND ping.received_at >= TIMESTAMP '2025-01-01'
    ) AS lapsed
    FROM (
        SELECT 'telemetry_events' AS table_name, driver_id FROM telemetry_events
        UNION ALL SELECT 'dim_driver', driver_id FROM dim_driver
        UNION ALL SELECT 'fact_anomaly_events', driver_id FROM fact_anomaly_events
        UNION ALL SELECT 'fact_trip_summary', driver_id FROM fact_trip_summary
    ) AS named
) AS judged USING (table_name)
GROUP BY table_name
