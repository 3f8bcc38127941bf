SELECT $label(province_name) AS province, $label(municipality_name) AS municipality,
    first(nullif($trimmed(psgc_code), '') ORDER BY line_no) AS code
FROM code_lookup
GROUP BY 1, 2
