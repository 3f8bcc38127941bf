WITH features AS (
    SELECT *, $label(province_name) AS province, $label(municipality_name) AS municipality
    FROM $boundary_features
    WHERE psgc_code IS NOT NULL),
compared AS (
    SELECT record_id, f.province, f.municipality, d.psgc_code, loss,
        bool_or(f.psgc_code = d.psgc_code) AS fits,
        first(f.psgc_code ORDER BY file_id, feature_no) AS usual,
        first(f.psgc_code ORDER BY file_id, feature_no)
            FILTER (try_cast(f.psgc_code AS DOUBLE) = try_cast(d.psgc_code AS DOUBLE)) AS restored
    FROM $tidy_records AS d
    LEFT JOIN $alias_rules ON variant = d.municipality
    JOIN features AS f
        ON f.province = d.province AND f.municipality = coalesce(canonical, d.municipality)
    WHERE $trimmed(d.psgc_code) != ''
    GROUP BY ALL)
SELECT record_id, province, municipality, psgc_code,
    CASE WHEN restored IS NOT NULL THEN 'mangled'
        WHEN psgc_code IN (SELECT psgc_code FROM features) THEN 'other_place'
        ELSE 'unknown_code' END AS finding,
    coalesce(restored, usual) AS proposed_code, loss AS loss_php
FROM compared
WHERE NOT fits
