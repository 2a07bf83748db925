-- uses: telemetry_rejections
WITH masters(source_file, total_records, kept) AS (
    SELECT 'vehicles.csv', count(*), count(vehicle_id || vehicle_type) FROM vehicles
    UNION ALL SELECT 'drivers.csv', count(*), count(driver_id) FROM drivers
    UNION ALL SELECT 'customers.csv', count(*), count(customer_id) FROM fleet_customers
    UNION ALL SELECT 'trips.csv', count(*), count(trip_id || vehicle_id) FROM trips
)
SELECT 'telemetry_events.parquet' AS source_file,
    stage, total_records, rejected_records, rejection_reason
FROM telemetry_rejections, LATERAL (
    VALUES ('EXTRACT', 0, ''),
        ('CLEAN - null fields', null_fields, 'null vehicle/timestamp/GPS'),
        ('CLEAN - negative speed', negative_speed, 'negative speed_kmph'),
        ('CLEAN - orphan vehicles', orphans, 'vehicle not in vehicles.csv'),
        ('CLEAN - duplicate event_id', duplicates, 'kept first by timestamp')
) AS checks(stage, rejected_records, rejection_reason)
UNION ALL SELECT source_file, 'EXTRACT', total_records, 0, '' FROM masters
UNION ALL SELECT source_file, 'CLEAN', total_records, total_records - kept,
    if(kept < total_records, 'null key fields', '')
FROM masters
