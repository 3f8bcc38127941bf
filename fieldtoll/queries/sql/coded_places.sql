SELECT row_id, province, municipality, code AS psgc_code
FROM $normalized_text LEFT JOIN $known_places USING (province, municipality)
