SELECT $label(province_name) AS province_name, $label(municipality_name) AS municipality_name,
    first($trimmed(psgc_code) ORDER BY file_id, feature_no) AS psgc_code
FROM $boundary_features
GROUP BY 1, 2
