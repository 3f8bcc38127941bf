WITH keyed AS (
    SELECT t.*, arrived_at,
        $label(province) || chr(0) || $label(municipality) || chr(0) || $label(commodity) || chr(0)
            || $label(disaster_type_raw) || chr(0) || $label(disaster_name) || chr(0)
            || event_date_start || event_date_end AS report
    FROM $appended_loss_table AS t LEFT JOIN record_files USING (file_id)),
counted AS (
    SELECT *, count(file_id) OVER same_report AS incoming,
        if(file_id IS NULL OR report IS NULL, 0, count(*) OVER same_report - incoming) AS replaced,
        row_number() OVER (same_report ORDER BY arrived_at DESC, file_id DESC, row_no DESC) AS age
    FROM keyed
    WINDOW same_report AS (PARTITION BY report))
SELECT file_id, row_no,
    CASE WHEN file_id IS NULL THEN 'kept' WHEN replaced > 0 THEN 'updated' ELSE 'inserted' END
        AS outcome,
    replaced AS replaced_records,
    * EXCLUDE (file_id, row_no, arrived_at, report, incoming, replaced, age)
FROM counted
WHERE report IS NULL OR incoming = 0 OR age = 1
