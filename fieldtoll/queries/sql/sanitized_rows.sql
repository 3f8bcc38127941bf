SELECT row_id, raw.source_row_number, d.year, d.event_date_start, d.event_date_end,
    c.* EXCLUDE (row_id), t.* EXCLUDE (row_id, province, municipality),
    n.* EXCLUDE (row_id, year_original), sanitation_remarks,
    concat_ws('; ',
        if(c.province IS NULL, 'Missing essential field (province).', NULL),
        if(c.municipality IS NULL, 'Missing essential field (municipality).', NULL),
        if(n.year_original IS NULL, format('Original Year column is not a valid number: ''{}''',
            coalesce(raw.year_original, 'nan')), NULL),
        if(event_date_start IS NULL, format('Unparseable date: ''{}''{}',
            coalesce(native_date::TIMESTAMP::TEXT, date_range_str, 'nan'),
            if(regexp_matches(sanitation_remarks, 'Invalid|Ambiguous|differs significantly'),
                ' (' || sanitation_remarks || ')', '')), NULL),
        if(n.losses_php_grand_total = 0, 'Missing or zero Grand Total for PHP loss.', NULL),
        if(c.psgc_code IS NULL, format(
            'PSGC code not found for province/municipality: ''{}'' / ''{}''.',
            c.province, c.municipality), NULL),
        if(event_date_start > event_date_end, format(
            'Date range invalid: Start date ({}) is after end date ({}).',
            event_date_start, event_date_end), NULL),
        if((n.area_partially_damaged_ha > 0 OR n.area_totally_damaged_ha > 0)
            AND n.area_total_affected_ha > 0
            AND abs(n.area_partially_damaged_ha + n.area_totally_damaged_ha
                - n.area_total_affected_ha) >= 0.01,
            format('Area inconsistency: Partial({}) + Totally({}) != Total({}).',
                n.area_partially_damaged_ha::TEXT, n.area_totally_damaged_ha::TEXT,
                n.area_total_affected_ha::TEXT), NULL)) AS error_reason
FROM loss_rows AS raw
JOIN $normalized_text AS t USING (row_id)
JOIN $coded_places AS c USING (row_id)
JOIN $cleaned_numbers AS n USING (row_id)
JOIN $event_periods AS d USING (row_id)
WHERE row_id NOT IN (
    SELECT row_id FROM loss_rows
    WHERE COLUMNS(* EXCLUDE (row_id, sheet_id, source_row_number, arrived_at)) IS NULL)
