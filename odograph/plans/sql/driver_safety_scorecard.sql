-- uses: fact_anomaly_events
WITH scores AS (
    SELECT driver_id,
        (SELECT min(driver_name) FROM drivers WHERE drivers.driver_id = driven.driver_id)
            AS driver_name,
        distance_km,
        count(*) FILTER (anomaly_type = 'OVERSPEEDING') AS overspeed_count,
        count(*) FILTER (anomaly_type = 'EXCESSIVE_IDLING') AS idling_count,
        if(distance_km >= 1, 100 * (overspeed_count + idling_count) / distance_km, NULL)
            AS events_per_100km
    FROM (
        SELECT driver_id, ifnull(sum(dist_to_prev_km), 0) AS distance_km FROM segments GROUP BY ALL
    ) AS driven
    LEFT JOIN fact_anomaly_events USING (driver_id)
    WHERE driver_id IS NOT NULL
    GROUP BY driven.driver_id, distance_km
)
SELECT *,
    if(events_per_100km IS NULL, NULL, rank() OVER (ORDER BY events_per_100km DESC NULLS LAST))
        AS risk_rank
FROM scores
