-- uses: dim_vehicle, dim_customer
SELECT vehicle.*, customer_name, city, industry
FROM (
    SELECT DISTINCT ON (vehicle_id) *, count(*) OVER (PARTITION BY vehicle_id) AS source_rows
    FROM dim_vehicle
    ORDER BY vehicle_id, registration_date DESC NULLS LAST, vehicle_type, customer_id,
        vehicle_number
) AS vehicle
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) * FROM dim_customer
    ORDER BY customer_id, customer_name, city, industry
) AS owner USING (customer_id)
