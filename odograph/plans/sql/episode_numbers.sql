-- uses: idle_episodes
SELECT ping.*, episode_no
FROM clean_telemetry AS ping
JOIN idle_episodes AS episode
    ON episode.vehicle_id = ping.vehicle_id AND event_timestamp BETWEEN start_time AND end_time
WHERE speed_kmph = 0 AND ignition_status = 'ON'
