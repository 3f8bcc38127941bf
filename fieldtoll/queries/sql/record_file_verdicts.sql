SELECT file_id, file_name,
    CASE WHEN file_name NOT LIKE '%.csv' THEN 'ignored' WHEN header IS NULL THEN 'empty'
        WHEN NOT well_formed THEN 'malformed' WHEN len(lacking) > 0 THEN 'missing_columns'
        WHEN list_sort(header) != $record_columns THEN 'schema_mismatch'
        ELSE 'loaded' END AS status,
    if(status = 'missing_columns', array_to_string(lacking, ','), NULL) AS missing_columns,
    if(status = 'loaded', len(records), 0) AS rows_loaded
FROM (
    SELECT *, [name FOR name IN
        ['year', 'event_date_start', 'province', 'municipality', 'losses_php_grand_total']
        IF name NOT IN header] AS lacking
    FROM $split_files(record_files))
