-- uses: dim_vehicle, dim_driver, dim_customer, dim_date
-- uses: fact_anomaly_events, fact_trip_summary, fact_daily_vehicle_summary
WITH cells AS (
    UNPIVOT (
        SELECT 'dim_vehicle' AS table_name, vehicle_id, customer_id FROM dim_vehicle
        UNION ALL BY NAME SELECT 'dim_driver' AS table_name, driver_id, vehicle_id FROM dim_driver
        UNION ALL BY NAME SELECT 'dim_customer' AS table_name, customer_id FROM dim_customer
        UNION ALL BY NAME SELECT 'dim_date' AS table_name, date_id::TEXT AS date_id FROM dim_date
        UNION ALL BY NAME
        SELECT 'fact_anomaly_events' AS table_name, vehicle_id, driver_id, date_id::TEXT AS date_id
        FROM fact_anomaly_events
        UNION ALL BY NAME
        SELECT 'fact_trip_summary' AS table_name, trip_id, vehicle_id, driver_id
        FROM fact_trip_summary
        UNION ALL BY NAME
        SELECT 'fact_daily_vehicle_summary' AS table_name, vehicle_id, date_id::TEXT AS date_id
        FROM fact_daily_vehicle_summary
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE value
), checks(check_type, table_name, column_name) AS (
    VALUES ('UNIQUE', 'dim_vehicle', 'vehicle_id'),
        ('UNIQUE', 'dim_driver', 'driver_id'),
        ('UNIQUE', 'dim_customer', 'customer_id'),
        ('UNIQUE', 'fact_trip_summary', 'trip_id'),
        ('REFERENCE', 'dim_vehicle', 'customer_id'),
        ('REFERENCE', 'dim_driver', 'vehicle_id'),
        ('REFERENCE', 'fact_anomaly_events', 'vehicle_id'),
        ('REFERENCE', 'fact_anomaly_events', 'driver_id'),
        ('REFERENCE', 'fact_anomaly_events', 'date_id'),
        ('REFERENCE', 'fact_trip_summary', 'vehicle_id'),
        ('REFERENCE', 'fact_trip_summary', 'driver_id'),
        ('REFERENCE', 'fact_daily_vehicle_summary', 'vehicle_id'),
        ('REFERENCE', 'fact_daily_vehicle_summary', 'date_id')
), judged AS (
    SELECT *,
        count(*) OVER (PARTITION BY table_name, column_name, value) > 1 AS is_repeated,
        bool_or(table_name = 'dim_' || column_name[:-4])
            OVER (PARTITION BY column_name, value) AS is_listed
    FROM cells
)
SELECT check_type, table_name, column_name,
    count(value) AS checked_rows,
    count(value) FILTER (fails) AS failed_rows,
    count(DISTINCT value) FILTER (fails) AS failed_values
FROM (
    SELECT *, if(check_type = 'UNIQUE', is_repeated, NOT is_listed) AS fails
    FROM checks LEFT JOIN judged USING (table_name, column_name)
)
GROUP BY ALL
