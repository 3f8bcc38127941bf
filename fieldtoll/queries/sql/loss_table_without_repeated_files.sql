WITH spelt AS (
    SELECT file_id, row_no, struct_pack(*COLUMNS(* EXCLUDE (file_id))) AS record
    FROM $strictly_imported_rows),
files AS (SELECT file_id, list(record ORDER BY row_no) AS records FROM spelt GROUP BY file_id)
SELECT * FROM $appended_loss_table
WHERE file_id IS NULL OR file_id IN (SELECT min(file_id) FROM files GROUP BY records)
