-- uses: daily_activity, vehicle_directory
WITH centred AS (
    SELECT date_id, vehicle_id, measure, vehicle_type, observed_value,
        median(observed_value) OVER (PARTITION BY vehicle_type, measure) AS typical_value
    FROM (
        UNPIVOT daily_activity ON total_distance_km, idle_hours
        INTO NAME measure VALUE observed_value
    )
    JOIN vehicle_directory USING (vehicle_id)
)
SELECT *,
    (observed_value - typical_value) / (1.4826 * nullif(
        median(abs(observed_value - typical_value)) OVER (PARTITION BY vehicle_type, measure), 0
    )) AS score
FROM centred
QUALIFY abs(score) > 3.5
