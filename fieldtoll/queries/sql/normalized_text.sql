SELECT row_id, $sheet_label(province) AS province,
    CASE WHEN variant IS NULL THEN $sheet_label(municipality) ELSE $sheet_label(canonical) END
        AS municipality,
    $sheet_label(uncoded) AS commodity,
    $sheet_label(disaster_type_raw) AS disaster_type_raw,
    $sheet_label(disaster_category) AS disaster_category,
    $sheet_label(disaster_name) AS disaster_name
FROM (
    SELECT *, regexp_replace($label(commodity), '^\d+[\pZ\t-\r\x85]*-', '') AS uncoded
    FROM loss_rows) AS r
LEFT JOIN $alias_rules ON $sheet_label(r.municipality) = variant
