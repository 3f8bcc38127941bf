SELECT * EXCLUDE (file_name, arrived_at, header, cell)
FROM $file_records(record_files)
WHERE file_name LIKE '%.csv' AND list_sort(header) = $record_columns
