-- uses: fact_daily_vehicle_summary, vehicle_directory
SELECT *, strptime(date_id::TEXT, '%Y%m%d')::DATE AS day
FROM fact_daily_vehicle_summary
LEFT JOIN vehicle_directory USING (vehicle_id)
