-- uses: ordered_pings
WITH idle AS (
    SELECT * FROM ordered_pings WHERE speed_kmph = 0 AND ignition_status = 'ON'
), openers AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY ping_no) AS episode_no
    FROM idle
    WHERE NOT EXISTS (
        SELECT 1 FROM idle AS earlier
        WHERE earlier.vehicle_id = idle.vehicle_id AND earlier.ping_no < idle.ping_no
          AND earlier.event_timestamp
            >= date_trunc('second', idle.event_timestamp) - INTERVAL 300 SECOND
    )
)
SELECT opener.vehicle_id, opener.episode_no,
    opener.event_timestamp AS start_time,
    max(idle.event_timestamp) AS end_time,
    max(date_diff('second', opener.event_timestamp, idle.event_timestamp)) AS duration_secs,
    count(*) AS ping_count,
    opener.driver_id, opener.trip_id, opener.latitude, opener.longitude
FROM idle
ASOF JOIN openers AS opener
    ON idle.vehicle_id = opener.vehicle_id AND idle.ping_no >= opener.ping_no
GROUP BY ALL
