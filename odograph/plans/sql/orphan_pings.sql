SELECT * FROM telemetry_events ANTI JOIN vehicles USING (vehicle_id) WHERE vehicle_id IS NOT NULL
