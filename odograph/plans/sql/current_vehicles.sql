-- uses: vehicle_states
SELECT * EXCLUDE (is_removed)
FROM vehicle_states
QUALIFY rank() OVER (PARTITION BY vehicle_id ORDER BY changed_at DESC NULLS LAST) = 1
    AND NOT is_removed
