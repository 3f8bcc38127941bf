SELECT record_id, first(record_id) OVER newest_first AS current_record_id,
    count(*) OVER same_report AS versions, loss AS loss_php,
    first(loss) OVER newest_first AS current_loss_php
FROM $tidy_records
WHERE province || municipality || commodity || disaster_type_raw || disaster_name
    || event_date_start || event_date_end IS NOT NULL
WINDOW same_report AS (PARTITION BY province, municipality, commodity, disaster_type_raw,
        disaster_name, event_date_start, event_date_end),
    newest_first AS (same_report ORDER BY loaded_at DESC, record_id DESC)
QUALIFY record_id != current_record_id
