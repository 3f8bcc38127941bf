SELECT *, count(*) AS row_count
FROM (
    SELECT $sheet_label(province) AS province, $sheet_label(municipality) AS municipality
    FROM loss_rows)
WHERE province IS NOT NULL AND municipality IS NOT NULL
GROUP BY ALL
