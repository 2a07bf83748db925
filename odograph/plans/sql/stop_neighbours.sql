-- uses: vehicle_stops
WITH taken AS (
    SELECT *, radians(latitude) AS lat, radians(longitude) AS lon
    FROM vehicle_stops
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT own.vehicle_id, own.start_time, own.dwell_secs,
    count(DISTINCT other.vehicle_id) - 1 AS vehicles_present,
    min(other.start_time) FILTER (other.vehicle_id <> own.vehicle_id) AS earliest_arrival
FROM taken AS own
JOIN taken AS other ON own.start_time BETWEEN other.start_time AND other.end_time
WHERE 0.2 >= 12742 * asin(sqrt(least(1,
    sin((own.lat - other.lat) / 2) ** 2
    + sin((own.lon - other.lon) / 2) ** 2 * cos(own.lat) * cos(other.lat))))
GROUP BY ALL
