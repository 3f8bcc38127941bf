SELECT province, municipality, row_count AS estimated_rows,
    sum(row_count) OVER ()::BIGINT AS unknown_rows
FROM $raw_spellings ANTI JOIN $known_places USING (province, municipality)
QUALIFY estimated_rows * 500 >= unknown_rows
