SELECT row_id, if(error_reason = '', 'clean', 'quarantine') AS destination, * EXCLUDE (row_id)
FROM $sanitized_rows
