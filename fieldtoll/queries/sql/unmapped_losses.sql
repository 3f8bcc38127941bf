SELECT province,
    CASE WHEN psgc_code IS NULL THEN 'no_code' WHEN shapes IS NULL THEN 'unknown_code'
        ELSE ['no_geometry', 'mapped', 'mapped_repeatedly'][least(shapes, 2) + 1] END AS status,
    count(*) AS record_count, sum(loss) AS total_loss_php
FROM $tidy_records
LEFT JOIN (SELECT psgc_code, count(geometry_geojson) AS shapes FROM $distinct_features GROUP BY ALL)
    USING (psgc_code)
GROUP BY ALL
