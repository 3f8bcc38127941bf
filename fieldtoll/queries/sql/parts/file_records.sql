-- The typed records of an inbox's well-formed CSV files.
WITH numbered AS (
    SELECT * EXCLUDE (records), unnest(records) AS fields, generate_subscripts(records, 1) AS row_no
    FROM $split_files({value})
    WHERE well_formed),
by_name AS (
    SELECT *, map(header, [nullif(fields[i + 1], '') FOR i IN range(len(header))]) AS cell
    FROM numbered)
SELECT file_name, arrived_at, header, cell, file_id, row_no,
    $integer(cell['year']) AS year,
    $iso_date(cell['event_date_start']) AS event_date_start,
    $iso_date(cell['event_date_end']) AS event_date_end,
    $label(cell['province']) AS province,
    $label(cell['municipality']) AS municipality,
    $trimmed(cell['psgc_code']) AS psgc_code,
    cell['commodity'] AS commodity,
    cell['disaster_type_raw'] AS disaster_type_raw,
    cell['disaster_category'] AS disaster_category,
    cell['disaster_name'] AS disaster_name,
    $number(cell['area_partially_damaged_ha']) AS area_partially_damaged_ha,
    $number(cell['area_totally_damaged_ha']) AS area_totally_damaged_ha,
    $number(cell['area_total_affected_ha']) AS area_total_affected_ha,
    $integer(cell['farmers_affected']) AS farmers_affected,
    $number(cell['volume_loss_mt']) AS volume_loss_mt,
    $number(cell['losses_php_production_cost']) AS losses_php_production_cost,
    $number(cell['losses_php_farm_gate']) AS losses_php_farm_gate,
    $number(cell['losses_php_grand_total']) AS losses_php_grand_total,
    cell['sanitation_remarks'] AS sanitation_remarks
FROM by_name
