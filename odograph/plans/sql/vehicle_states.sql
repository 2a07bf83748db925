-- uses: vehicle_directory
SELECT vehicle_id, vehicle_number, vehicle_type, customer_id, registration_date,
    NULL::TIMESTAMP AS changed_at, false AS is_removed
FROM vehicle_directory
UNION ALL BY NAME
SELECT * EXCLUDE (update_id)
FROM vehicle_updates
WHERE vehicle_id IS NOT NULL AND (is_removed OR vehicle_type IS NOT NULL)
QUALIFY update_id = max(update_id) OVER (PARTITION BY vehicle_id, changed_at)
