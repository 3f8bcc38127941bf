-- The loss table with nulls for NaN and infinities.
SELECT * REPLACE (
    $finite(area_partially_damaged_ha) AS area_partially_damaged_ha,
    $finite(area_totally_damaged_ha) AS area_totally_damaged_ha,
    $finite(area_total_affected_ha) AS area_total_affected_ha,
    $finite(volume_loss_mt) AS volume_loss_mt,
    $finite(losses_php_production_cost) AS losses_php_production_cost,
    $finite(losses_php_farm_gate) AS losses_php_farm_gate,
    $finite(losses_php_grand_total) AS losses_php_grand_total)
FROM disasters
