SELECT row_id, error_reason FROM $sanitized_rows
