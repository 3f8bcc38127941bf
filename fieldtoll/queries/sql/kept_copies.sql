SELECT record_id, copies
FROM (
    SELECT * EXCLUDE (record_id, loaded_at),
        first(record_id ORDER BY loaded_at, record_id) AS record_id, count(*) AS copies
    FROM disasters
    GROUP BY ALL)
