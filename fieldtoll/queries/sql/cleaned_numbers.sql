SELECT row_id, try_cast(trunc($number(year_original)) AS BIGINT) AS year_original,
    coalesce($number(area_partially_damaged_ha), 0) AS area_partially_damaged_ha,
    coalesce($number(area_totally_damaged_ha), 0) AS area_totally_damaged_ha,
    coalesce($number(area_total_affected_ha), 0) AS area_total_affected_ha,
    coalesce($integer(farmers_affected), 0) AS farmers_affected,
    coalesce($number(volume_loss_mt), 0) AS volume_loss_mt,
    coalesce($number(losses_php_production_cost), 0) AS losses_php_production_cost,
    coalesce($number(losses_php_farm_gate), 0) AS losses_php_farm_gate,
    coalesce($number(losses_php_grand_total), 0) AS losses_php_grand_total
FROM (
    SELECT row_id, year_original, replace(COLUMNS('^(area|farmers|volume|losses)_'), ',', '')
    FROM loss_rows)
