SELECT * EXCLUDE (file_name, arrived_at, header, cell) REPLACE (
    coalesce(province, 'UNKNOWN') AS province,
    coalesce(municipality, 'UNKNOWN') AS municipality,
    $text_default(commodity) AS commodity,
    $text_default(disaster_type_raw) AS disaster_type_raw,
    $text_default(disaster_category) AS disaster_category,
    $text_default(disaster_name) AS disaster_name,
    $text_default(sanitation_remarks) AS sanitation_remarks,
    $zero_default(area_partially_damaged_ha) AS area_partially_damaged_ha,
    $zero_default(area_totally_damaged_ha) AS area_totally_damaged_ha,
    $zero_default(area_total_affected_ha) AS area_total_affected_ha,
    $zero_default(losses_php_production_cost) AS losses_php_production_cost,
    $zero_default(losses_php_farm_gate) AS losses_php_farm_gate,
    $zero_default(losses_php_grand_total) AS losses_php_grand_total),
    cell['crop_stage'] AS crop_stage, cell['field_office'] AS field_office
FROM $file_records(record_files)
WHERE file_name[-4:] IN ('.csv', '.CSV')
    AND list_has_all(header, ['event_date_start', 'event_date_end'])
