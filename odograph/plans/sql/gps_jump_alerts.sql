-- uses: timely_pings
WITH positions AS (
    SELECT DISTINCT ON (vehicle_id, event_timestamp) *
    FROM timely_pings
    ORDER BY vehicle_id, event_timestamp, latitude, longitude
), moves AS (
    SELECT *, radians(latitude) AS lat, radians(longitude) AS lon,
        lag(event_timestamp) OVER track AS prev_ts,
        lag(radians(latitude)) OVER track AS from_lat,
        lag(radians(longitude)) OVER track AS from_lon
    FROM positions
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_timestamp)
)
SELECT vehicle_id, event_timestamp, prev_ts, latitude, longitude,
    CASE
        WHEN isfinite(lat + lon + from_lat + from_lon)
        THEN 12742 * asin(sqrt(least(1, greatest(0,
            sin((lat - from_lat) / 2) ** 2
            + sin((lon - from_lon) / 2) ** 2 * cos(lat) * cos(from_lat)))))
        ELSE 'NaN'::DOUBLE
    END AS raw_dist_km,
    raw_dist_km / (nullif(date_diff('second', prev_ts, event_timestamp), 0) / 3600)
        AS calc_speed_kmph
FROM moves
WHERE calc_speed_kmph > 200
