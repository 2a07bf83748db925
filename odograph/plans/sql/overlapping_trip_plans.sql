-- uses: resolved_plans
SELECT a.trip_id AS trip_id_a, b.trip_id AS trip_id_b, vehicle_id,
    greatest(a.planned_start, b.planned_start) AS overlap_start,
    least(a.planned_end, b.planned_end) AS overlap_end
FROM resolved_plans AS a
JOIN resolved_plans AS b USING (vehicle_id)
WHERE a.trip_id < b.trip_id AND overlap_start < overlap_end
  AND a.status IS DISTINCT FROM 'CANCELLED' AND a.planned_start < a.planned_end
  AND b.status IS DISTINCT FROM 'CANCELLED' AND b.planned_start < b.planned_end
