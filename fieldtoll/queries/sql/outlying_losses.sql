SELECT record_id, commodity, loss / area_total_affected_ha AS loss_per_unit,
    quantile_disc(loss_per_unit, 0.5) OVER (PARTITION BY commodity) AS median_loss_per_unit,
    loss_per_unit / median_loss_per_unit AS ratio, if(ratio > 10, 'high', 'low') AS direction
FROM $tidy_records
WHERE commodity IS NOT NULL AND loss > 0 AND area_total_affected_ha > 0
QUALIFY ratio > 10 OR ratio < 0.1
