WITH counts AS (
    SELECT province, arrived_at, file_id, municipality,
        sum(registered_rice_farmers)::BIGINT AS farmers
    FROM $edition_rows GROUP BY ALL),
dated AS (
    SELECT record_id, municipality, farmers_affected, file_id
    FROM $tidy_records AS d
    LEFT JOIN (SELECT DISTINCT province, arrived_at, file_id FROM counts) AS e
        ON e.province = d.province AND arrived_at::DATE <= event_date_start
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at DESC, file_id DESC) = 1)
SELECT record_id, file_id, farmers AS registered_rice_farmers,
    CASE WHEN farmers > 0 THEN farmers_affected / farmers END AS share_affected
FROM dated LEFT JOIN counts USING (file_id, municipality)
