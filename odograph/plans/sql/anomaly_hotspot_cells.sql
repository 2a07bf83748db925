-- uses: fact_anomaly_events
WITH spots AS (
    SELECT anomaly_type, floor(lat * 100)::INTEGER AS cell_y, floor(long * 100)::INTEGER AS cell_x,
        count(*) AS anomaly_count, count(DISTINCT vehicle_id) AS vehicle_count
    FROM fact_anomaly_events
    WHERE abs(lat) <= 90 AND abs(long) <= 180
    GROUP BY ALL
), traffic AS (
    SELECT floor(latitude * 100) AS cell_y, floor(longitude * 100) AS cell_x, count(*) AS ping_count
    FROM clean_telemetry
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
)
SELECT spot.*,
    (
        SELECT sum(near.anomaly_count)::BIGINT FROM spots AS near
        WHERE near.anomaly_type = spot.anomaly_type
          AND abs(near.cell_y - spot.cell_y) <= 1 AND abs(near.cell_x - spot.cell_x) <= 1
    ) AS nearby_count,
    ping_count, anomaly_count / ping_count AS anomalies_per_ping
FROM spots AS spot
JOIN traffic USING (cell_y, cell_x)
