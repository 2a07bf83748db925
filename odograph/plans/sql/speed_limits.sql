-- Speed limits in km/h by vehicle type.
SELECT *
FROM (VALUES ('BIKE', 60), ('3W', 50), ('LCV', 80), ('HCV', 70)) AS limits(vehicle_type, limit_kmph)
