WITH everything AS (SELECT 1 AS request_id, * FROM $finite_records)
SELECT * EXCLUDE (request_id) FROM $map_totals(everything)
