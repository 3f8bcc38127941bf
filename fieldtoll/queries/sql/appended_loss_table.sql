SELECT NULL::BIGINT AS file_id, record_id AS row_no, * EXCLUDE (record_id, loaded_at) FROM disasters
UNION ALL
SELECT * FROM $strictly_imported_rows
