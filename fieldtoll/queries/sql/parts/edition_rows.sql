-- The municipality rows of the registry sheets that name a province.
SELECT $label(named) AS province, $trimmed(entry.place_name) AS municipality,
    coalesce($integer(entry.farmer_count), 0) AS registered_rice_farmers,
    coalesce($number(entry.rice_area), 0) AS total_declared_rice_area_ha, file_id, arrived_at
FROM (
    SELECT file_id, arrived_at, unnest(sheet_rows) AS entry,
        regexp_extract(file_name, '(?i)RSBSA (.*?) Rice Farmers', 1) AS named
    FROM registry_sheets)
WHERE province != '' AND $is_municipality_row(entry)
