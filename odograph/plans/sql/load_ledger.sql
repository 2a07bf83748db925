-- uses: valid_pings
WITH ranked AS (
    SELECT event_id, received_at::DATE AS batch_date,
        rank() OVER (
            PARTITION BY event_id
            ORDER BY event_timestamp, vehicle_id, driver_id, trip_id, latitude, longitude,
                speed_kmph, heading, gps_accuracy, ignition_status, battery_level
        ) AS place
    FROM valid_pings
), contests AS (
    SELECT batch_date, count(*) AS copies, min(place) AS best,
        min(min(place)) OVER (
            PARTITION BY event_id ORDER BY batch_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS held
    FROM ranked
    GROUP BY event_id, batch_date
), batches AS (
    SELECT batch_date, received_rows,
        received_rows - ifnull(sum(copies), 0)::BIGINT AS invalid_rows,
        count(best) - count(held) AS inserted_rows,
        count(*) FILTER (best < held) AS replaced_rows
    FROM (
        SELECT received_at::DATE AS batch_date, count(*) AS received_rows
        FROM telemetry_events
        GROUP BY ALL
    )
    LEFT JOIN contests USING (batch_date)
    GROUP BY batch_date, received_rows
)
SELECT *,
    received_rows - invalid_rows - inserted_rows - replaced_rows AS ignored_rows,
    (sum(inserted_rows) OVER (ORDER BY batch_date))::BIGINT AS table_rows
FROM batches
