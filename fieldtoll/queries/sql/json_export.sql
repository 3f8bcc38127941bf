SELECT * EXCLUDE (loaded_at) REPLACE (
    event_date_start::TEXT AS event_date_start, event_date_end::TEXT AS event_date_end),
    20 AS key_count
FROM $finite_records
