WITH stored AS (SELECT file_id, count(*) AS found FROM $merged_loss_table GROUP BY file_id)
SELECT file_id, file_name, rows_loaded, coalesce(found, 0) AS rows_stored,
    if(rows_stored < rows_loaded, 'reduced', 'complete') AS finding
FROM $record_file_verdicts AS verdicts LEFT JOIN stored USING (file_id)
WHERE status = 'loaded'
