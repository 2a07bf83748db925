-- uses: vehicle_states
WITH changes AS (
    SELECT *
    FROM (
        SELECT *, if(
            is_removed, NULL, (vehicle_number, vehicle_type, customer_id, registration_date)
        ) AS state
        FROM vehicle_states
    )
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY vehicle_id ORDER BY changed_at NULLS FIRST)
)
SELECT vehicle_id, vehicle_number, vehicle_type, customer_id, registration_date,
    count(state) OVER life AS version_no,
    changed_at AS valid_from,
    lead(changed_at) OVER life AS valid_to
FROM changes
WINDOW life AS (PARTITION BY vehicle_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_removed
