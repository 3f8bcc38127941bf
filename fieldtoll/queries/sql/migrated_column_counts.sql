WITH losses AS (SELECT * EXCLUDE (file_id, row_no) FROM $appended_loss_table),
registry AS $registry_with_newest_sheets,
quarantine AS (SELECT * EXCLUDE (file_id, row_no) FROM $quarantine_table)
SELECT 'losses' AS table_name, * FROM $column_counts(losses)
UNION ALL
SELECT 'registry', * FROM $column_counts(registry)
UNION ALL
SELECT 'quarantine', * FROM $column_counts(quarantine)
