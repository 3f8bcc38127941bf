WITH readings AS (
    SELECT row_id, event_date_start, event_date_end, CASE outcome
        WHEN 'ok' THEN [
            'Parsed from a native Excel date format.',
            'Parsed as a single day event.',
            'Parsed from ''Month Day-Day, Year'' format.',
            'Parsed from month-only range; assumed full month coverage.',
            'Parsed from month-only value; assumed full month.',
            'Parsed from a standard timestamp format.'][form]
        WHEN 'year_differs' THEN format(
            'Year in {} ({}) differs significantly from Year column ({}).',
            if(form = 1, 'Excel date', 'date string'), found_year, year_original) END AS remark
    FROM $fixed_form_dates JOIN $cleaned_numbers USING (row_id)
    UNION ALL
    SELECT row_id, event_date_start, event_date_end, CASE
        WHEN start_assumed OR end_assumed THEN concat_ws(' ',
            if(start_assumed, 'Start date assumed as 1st of month.', NULL),
            if(end_assumed, 'End date assumed as last day of month.', NULL))
        WHEN outcome = 'single' THEN 'Parsed as a single day event.'
        WHEN outcome = 'same_month' THEN 'Parsed as a date range within the same month.'
        WHEN outcome = 'range' THEN 'Parsed as a standard date range.'
        WHEN outcome = 'bad_start' THEN 'Invalid start month name'
        WHEN outcome = 'bad_end' THEN 'Invalid end month name'
        WHEN outcome = 'ambiguous' THEN 'Ambiguous range (Month to Day)'
        WHEN outcome = 'no_year'
            THEN 'Missing Year column value and could not extract year from date string.'
        ELSE format('Year in date string ({}-{}) differs significantly from Year column ({}).',
            year(opens), year(closes), anchor) END
    FROM $free_readings)
SELECT row_id, year(event_date_start) AS year, event_date_start, event_date_end,
    remark AS sanitation_remarks
FROM loss_rows LEFT JOIN readings USING (row_id)
