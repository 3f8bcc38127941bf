WITH mapped AS (
    SELECT province_name AS province, municipality_name AS municipality,
        nullif(psgc_code, '') AS boundary_code
    FROM $derived_code_lookup),
mentions AS (
    SELECT $label(province) AS province, coalesce(canonical, $label(municipality)) AS municipality,
        count(*) AS mentioned
    FROM loss_rows LEFT JOIN $alias_rules ON variant = $label(municipality)
    GROUP BY 1, 2)
SELECT province, municipality, code AS lookup_code, boundary_code,
    CASE WHEN code IS NULL THEN 'not_in_lookup' WHEN boundary_code IS NULL THEN 'not_on_map'
        ELSE 'code_differs' END AS finding,
    coalesce(mentioned, 0) AS row_count
FROM $known_places
FULL JOIN mapped USING (province, municipality)
LEFT JOIN mentions USING (province, municipality)
WHERE code IS DISTINCT FROM boundary_code
    AND province NOT IN ('', 'NAN') AND municipality NOT IN ('', 'NAN')
