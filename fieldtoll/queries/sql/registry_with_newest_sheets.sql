WITH newest AS (
    SELECT * EXCLUDE (file_id, arrived_at) FROM $edition_rows
    QUALIFY rank() OVER (PARTITION BY province ORDER BY arrived_at DESC, file_id DESC) = 1)
SELECT * FROM farmer_registry WHERE province NOT IN (SELECT province FROM newest)
UNION ALL
SELECT * FROM newest
