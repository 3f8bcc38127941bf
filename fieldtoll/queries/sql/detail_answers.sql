SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY event_date_start DESC, province, municipality, record_id
    ) AS row_no, record_id, event_date_start, province, municipality
FROM $request_matches
WHERE row_limit BETWEEN 1 AND 50000
QUALIFY row_no <= row_limit
