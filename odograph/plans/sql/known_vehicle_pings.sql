SELECT * FROM telemetry_events SEMI JOIN vehicles USING (vehicle_id)
