-- uses: dim_vehicle, dim_driver, dim_customer, dim_date, quality_log_counts
-- uses: fact_anomaly_events, fact_trip_summary, fact_daily_vehicle_summary
SELECT 'dim_vehicle' AS table_name, count(*) AS row_count, NULL::DOUBLE AS control_total
FROM dim_vehicle
UNION ALL SELECT 'dim_driver', count(*), NULL FROM dim_driver
UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'fact_anomaly_events', count(*), ifnull(sum(duration_secs), 0)
FROM fact_anomaly_events
UNION ALL SELECT 'fact_trip_summary', count(*), ifnull(sum(actual_distance_km), 0)
FROM fact_trip_summary
UNION ALL SELECT 'fact_daily_vehicle_summary', count(*), ifnull(sum(total_distance_km), 0)
FROM fact_daily_vehicle_summary
UNION ALL SELECT 'data_quality_log', count(*), sum(rejected_records) FROM quality_log_counts
