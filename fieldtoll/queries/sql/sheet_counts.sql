SELECT sheet_id, count(*) - count(error_reason) AS blank_rows, count(error_reason) AS loaded_rows,
    count(*) FILTER (error_reason = '') AS clean_rows,
    count(*) FILTER (error_reason != '') AS rejected_rows,
    count(*) FILTER (error_reason = '' AND year(event_date_end) = year) AS same_year_rows,
    count(*) FILTER (error_reason = '' AND year(event_date_end) > year) AS spanning_rows
FROM loss_rows LEFT JOIN $sanitized_rows USING (row_id)
GROUP BY sheet_id
