SELECT DISTINCT ON (trip_id) *
FROM trips
WHERE trip_id || vehicle_id IS NOT NULL
ORDER BY trip_id, planned_start, planned_end, vehicle_id, origin_city, destination_city, status
