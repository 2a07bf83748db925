-- uses: fact_anomaly_events
WITH happenings(day_of_week, hour_of_day, kind) AS (
    SELECT day_of_week, hour_of_day, anomaly_type FROM fact_anomaly_events
    UNION ALL
    SELECT isodow(event_timestamp) % 7 - 1, hour(event_timestamp), 'PING' FROM clean_telemetry
    UNION ALL SELECT days.range, hours.range, NULL FROM range(-1, 6) AS days, range(24) AS hours
)
SELECT day_of_week, hour_of_day,
    count(*) FILTER (kind = 'OVERSPEEDING') AS overspeed_count,
    count(*) FILTER (kind = 'GPS_JUMP') AS jump_count,
    count(*) FILTER (kind = 'EXCESSIVE_IDLING') AS idling_count,
    count(*) FILTER (kind = 'PING') AS ping_count,
    1000 * (overspeed_count + jump_count + idling_count) / nullif(ping_count, 0)
        AS anomalies_per_1000_pings
FROM happenings
GROUP BY day_of_week, hour_of_day
