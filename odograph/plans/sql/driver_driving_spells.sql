-- uses: clean_telemetry
WITH pauses AS (
    SELECT driver_id, vehicle_id, event_timestamp AS moment,
        date_diff('second', lag(moment) OVER (PARTITION BY driver_id ORDER BY moment), moment)
            AS pause_secs
    FROM clean_telemetry
    WHERE driver_id IS NOT NULL AND speed_kmph > 0
), numbered AS (
    SELECT *,
        1 + count(*) FILTER (pause_secs > 1800) OVER (PARTITION BY driver_id ORDER BY moment)
            AS spell_no
    FROM pauses
)
SELECT driver_id, spell_no, min(moment) AS start_time, max(moment) AS end_time,
    date_diff('second', start_time, end_time) AS duration_secs,
    count(DISTINCT vehicle_id) AS vehicle_count, duration_secs > 7200 AS is_too_long
FROM numbered
GROUP BY driver_id, spell_no
