-- uses: segments
SELECT vehicle_id, minute_time,
    prev_lat + (latitude - prev_lat) * share AS latitude,
    prev_lon + (longitude - prev_lon) * share AS longitude
FROM (
    SELECT *,
        date_diff('microsecond', prev_ts, minute_time)
            / date_diff('microsecond', prev_ts, event_timestamp) AS share
    FROM (
        SELECT *, unnest(generate_series(
            date_trunc('minute', prev_ts) + INTERVAL 1 MINUTE, event_timestamp, INTERVAL 1 MINUTE
        )) AS minute_time
        FROM segments
        WHERE time_to_prev_secs BETWEEN 1 AND 600 AND calc_speed_kmph <= 200
    )
)
