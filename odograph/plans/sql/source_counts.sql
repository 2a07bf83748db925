WITH texts(source_file, text) AS (
    SELECT 'telemetry_events.parquet',
        concat(event_id, vehicle_id, driver_id, trip_id, ignition_status)
    FROM telemetry_events
    UNION ALL SELECT 'vehicles.csv', concat(vehicle_id, vehicle_number, vehicle_type, customer_id)
    FROM vehicles
    UNION ALL
    SELECT 'drivers.csv', concat(driver_id, driver_name, phone, license_number, vehicle_id)
    FROM drivers
    UNION ALL SELECT 'customers.csv', concat(customer_id, customer_name, city, industry)
    FROM fleet_customers
    UNION ALL SELECT 'trips.csv', concat(trip_id, vehicle_id, origin_city, destination_city, status)
    FROM trips
)
SELECT source_file, view_name, count(text) AS total_records,
    ifnull(sum(length(text)), 0)::BIGINT AS text_chars
FROM (
    VALUES ('telemetry_events.parquet', 'raw_telemetry'), ('vehicles.csv', 'raw_vehicles'),
        ('drivers.csv', 'raw_drivers'), ('customers.csv', 'raw_customers'),
        ('trips.csv', 'raw_trips')
) AS sources(source_file, view_name)
LEFT JOIN texts USING (source_file)
GROUP BY ALL
