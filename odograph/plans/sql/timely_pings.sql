-- uses: valid_pings
SELECT *
FROM valid_pings
WHERE event_timestamp BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR
