-- uses: timely_pings
WITH pauses AS (
    SELECT vehicle_id, event_timestamp AS moment,
        date_diff('second', lag(moment) OVER (PARTITION BY vehicle_id ORDER BY moment), moment)
            AS pause_secs
    FROM timely_pings
    WHERE speed_kmph = 0 AND ignition_status = 'ON'
), numbered AS (
    SELECT *,
        count(*) FILTER (pause_secs > 300) OVER (PARTITION BY vehicle_id ORDER BY moment) AS episode
    FROM pauses
)
SELECT vehicle_id, min(moment) AS start_time, max(moment) AS end_time,
    date_diff('second', start_time, end_time) AS duration_secs,
    if(duration_secs >= 3600, 'HIGH', if(duration_secs >= 1800, 'MEDIUM', 'LOW')) AS severity
FROM numbered
GROUP BY vehicle_id, episode
HAVING duration_secs > 900
