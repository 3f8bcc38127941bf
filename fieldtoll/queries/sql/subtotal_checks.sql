WITH entries AS (
    SELECT *, $is_municipality_row(entry) AS is_heading,
        coalesce($integer(entry.farmer_count), 0) AS farmers
    FROM (
        SELECT file_id, unnest(sheet_rows) AS entry, generate_subscripts(sheet_rows, 1) + 1 AS line
        FROM registry_sheets)
    WHERE concat(entry.place_name, entry.farmer_count, entry.rice_area) != ''
        AND $label(entry.place_name) IS DISTINCT FROM 'GRAND TOTAL')
SELECT h.file_id, h.line::INT AS sheet_row, $trimmed(h.entry.place_name) AS municipality,
    count(*) - 1 AS village_rows, h.farmers AS stated_farmers,
    (sum(e.farmers) - h.farmers)::BIGINT AS village_farmers,
    stated_farmers = village_farmers AS agrees
FROM entries AS e
ASOF JOIN (FROM entries WHERE is_heading) AS h ON e.file_id = h.file_id AND e.line >= h.line
GROUP BY h.file_id, h.line, h.entry.place_name, h.farmers
