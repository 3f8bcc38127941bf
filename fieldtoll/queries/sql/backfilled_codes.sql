SELECT record_id, code AS psgc_code,
    CASE WHEN code IS NOT NULL THEN 'filled'
        WHEN d.province IS NULL OR d.municipality IS NULL THEN 'no_name'
        ELSE 'not_found' END AS outcome
FROM $tidy_records AS d
LEFT JOIN $alias_rules ON variant = d.municipality
LEFT JOIN $known_places AS k
    ON k.province = d.province AND k.municipality = coalesce(canonical, d.municipality)
WHERE coalesce($trimmed(d.psgc_code), '') = ''
