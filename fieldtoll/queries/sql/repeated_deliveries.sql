WITH files AS (
    SELECT 'loss_workbooks' AS inbox, * REPLACE (hex(content) AS content) FROM loss_workbooks
    UNION ALL SELECT 'record_files', * REPLACE (hex(content) AS content) FROM record_files
    UNION ALL SELECT 'error_files', * REPLACE (hex(content) AS content) FROM error_files
    UNION ALL
    SELECT 'registry_workbooks', * REPLACE (hex(content) AS content) FROM registry_workbooks)
SELECT inbox, file_id, file_name, first(file_id) OVER arrivals AS first_file_id,
    (arrived_at::DATE - first(arrived_at::DATE) OVER arrivals)::INT AS days_later
FROM files
WHERE content != ''
WINDOW arrivals AS (PARTITION BY inbox, content ORDER BY arrived_at, file_id)
QUALIFY file_id != first_file_id
