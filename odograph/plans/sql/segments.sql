-- uses: ordered_pings
SELECT ping.*,
    before.latitude AS prev_lat,
    before.longitude AS prev_lon,
    before.event_timestamp AS prev_ts,
    CASE
        WHEN isfinite(prev_lat + prev_lon + ping.latitude + ping.longitude)
        THEN 12742 * asin(sqrt(least(1, greatest(0,
            sin(radians(ping.latitude) / 2 - radians(prev_lat) / 2) ** 2
            + sin(radians(ping.longitude) / 2 - radians(prev_lon) / 2) ** 2
                * cos(radians(prev_lat)) * cos(radians(ping.latitude))))))
        WHEN prev_ts IS NOT NULL THEN 'NaN'::DOUBLE
    END AS raw_dist_km,
    date_diff('second', prev_ts, ping.event_timestamp) AS time_to_prev_secs,
    raw_dist_km / (nullif(time_to_prev_secs, 0) / 3600) AS calc_speed_kmph,
    if(calc_speed_kmph > 200, 0, raw_dist_km) AS dist_to_prev_km,
    strftime(ping.event_timestamp, '%Y%m%d')::INTEGER AS date_id
FROM ordered_pings AS ping
LEFT JOIN ordered_pings AS before
    ON before.vehicle_id = ping.vehicle_id AND before.ping_no = ping.ping_no - 1
