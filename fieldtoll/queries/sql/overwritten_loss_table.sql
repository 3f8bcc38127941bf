WITH eligible AS (
    SELECT file_id, arrived_at, list_sort(header) AS layout
    FROM $split_files(record_files)
    WHERE file_name LIKE '%.csv' AND well_formed AND list_has_all(
        header, ['year', 'event_date_start', 'province', 'municipality', 'losses_php_grand_total']))
SELECT * EXCLUDE (file_name, arrived_at, header, cell)
FROM $file_records(record_files)
WHERE file_id IN (
    SELECT file_id FROM eligible
    WHERE layout = (SELECT layout FROM eligible ORDER BY arrived_at, file_id LIMIT 1))
