SELECT * FROM trips WHERE trip_id || vehicle_id IS NOT NULL
