SELECT file_id, feature_no, municipality_name, province_name, psgc_code, total_loss_php,
    incident_count, geometry_geojson
FROM $distinct_features
JOIN (
    SELECT psgc_code, sum(losses_php_grand_total) AS total_loss_php, count(*) AS incident_count
    FROM $finite_records GROUP BY ALL) USING (psgc_code)
WHERE geometry_geojson IS NOT NULL
