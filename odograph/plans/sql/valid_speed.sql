SELECT * FROM telemetry_events WHERE speed_kmph >= 0
