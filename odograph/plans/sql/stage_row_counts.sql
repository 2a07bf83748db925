-- uses: control_totals
SELECT if(table_name LIKE 'dim%', 'dimensions', 'facts') AS stage, table_name AS measure, row_count
FROM control_totals
WHERE table_name <> 'data_quality_log'
UNION ALL SELECT 'clean', 'kept', kept FROM telemetry_rejections
UNION ALL SELECT 'clean', 'rejected', total_records - kept FROM telemetry_rejections
UNION ALL SELECT 'metrics', 'jumps_zeroed', count(*) FILTER (calc_speed_kmph > 200) FROM segments
UNION ALL SELECT 'anomalies', 'anomaly_overspeeding', count(*) FROM anomaly_overspeeding
UNION ALL SELECT 'anomalies', 'anomaly_gps_jumps', count(*) FROM anomaly_gps_jumps
UNION ALL SELECT 'anomalies', 'anomaly_excessive_idling', count(*) FROM anomaly_excessive_idling
