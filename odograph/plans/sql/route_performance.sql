-- uses: trip_plan_reconciliation
SELECT origin_city, destination_city, count(*) AS trip_count,
    list_sort(list(actual_secs))[(count(*) + 1) // 2] AS median_secs,
    list_sort(list(actual_secs))[(9 * count(*) + 9) // 10] AS p90_secs,
    list_sort(list(actual_distance_km))[(count(*) + 1) // 2] AS median_distance_km,
    count(*) FILTER (end_delay_secs > 900) AS late_trips,
    late_trips / nullif(count(end_delay_secs), 0) AS late_share
FROM trip_plan_reconciliation
WHERE outcome IN ('MATCHED', 'OTHER_VEHICLE') AND origin_city || destination_city IS NOT NULL
GROUP BY origin_city, destination_city
