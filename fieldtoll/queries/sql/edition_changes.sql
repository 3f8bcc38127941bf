WITH counts AS (
    SELECT province, arrived_at, file_id, municipality,
        sum(registered_rice_farmers)::BIGINT AS farmers
    FROM $edition_rows GROUP BY ALL),
steps AS (
    SELECT province, file_id,
        lag(file_id) OVER (PARTITION BY province ORDER BY arrived_at, file_id) AS previous_file_id
    FROM (SELECT DISTINCT province, arrived_at, file_id FROM counts)),
compared AS (
    SELECT s.file_id, municipality, s.province, previous_file_id,
        max(farmers) FILTER (c.file_id = previous_file_id) AS old_farmers,
        max(farmers) FILTER (c.file_id = s.file_id) AS new_farmers
    FROM steps AS s
    JOIN counts AS c ON c.province = s.province AND c.file_id IN (s.file_id, previous_file_id)
    WHERE previous_file_id IS NOT NULL
    GROUP BY ALL)
SELECT file_id, municipality, province, previous_file_id,
    CASE WHEN old_farmers IS NULL THEN 'added' WHEN new_farmers IS NULL THEN 'dropped'
        ELSE 'recounted' END AS change_kind, old_farmers, new_farmers
FROM compared
WHERE old_farmers IS DISTINCT FROM new_farmers
