SELECT row_number() OVER (ORDER BY r.losses_php_grand_total DESC, record_id) AS row_no,
    record_id, coalesce(year, 0) AS year, event_date_start, event_date_end, province, municipality,
    psgc_code, commodity, disaster_type_raw, disaster_category, disaster_name,
    coalesce(COLUMNS('^(area|farmers)_'), 0), volume_loss_mt, coalesce(COLUMNS('^losses_'), 0),
    sanitation_remarks, coalesce(COLUMNS('_rice_|^percentage_'), 0)
FROM $related_records AS r
WHERE upper(disaster_category) = 'TYPHOON'
    AND event_date_start BETWEEN DATE '2022-10-05' AND DATE '2022-11-29'
QUALIFY row_no <= 100
