SELECT file_id, row_no, year, event_date_start, event_date_end,
    coalesce(cell['province'], 'Unknown') AS province,
    coalesce(cell['municipality'], 'Unknown') AS municipality,
    coalesce(COLUMNS('commodity|disaster_category|disaster_name'), 'Unknown'),
    coalesce(COLUMNS('^(area|farmers|losses)_'), 0),
    $integer(cell['source_row_number']) AS source_row_number,
    coalesce(cell['error_reason'], 'Unknown') AS error_reason,
    $text_default(disaster_type_raw) AS disaster_type_raw,
    $text_default(sanitation_remarks) AS sanitation_remarks
FROM $file_records(error_files)
WHERE file_name LIKE '%.csv' AND list_has_all(
    header || ['psgc_code', 'volume_loss_mt', 'disaster_type_raw', 'sanitation_remarks'],
    $record_columns || ['source_row_number', 'error_reason'])
