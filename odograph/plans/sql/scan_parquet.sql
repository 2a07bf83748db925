SELECT * FROM telemetry_events
