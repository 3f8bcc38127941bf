WITH measured AS (
    SELECT * REPLACE (
            $sheet_label(province) AS province,
            $sheet_label(municipality) AS municipality,
            $sheet_label(psgc_code) AS psgc_code),
        [area_partially_damaged_ha, area_totally_damaged_ha, area_total_affected_ha,
            losses_php_production_cost, losses_php_farm_gate, losses_php_grand_total,
            farmers_affected, volume_loss_mt] AS stored,
        [if(isfinite(measure), measure, 0) FOR measure IN stored] AS m
    FROM disasters),
judged AS (
    SELECT record_id, m[6] AS loss_php, [
        if(province IS NULL, 'province', NULL),
        if(municipality IS NULL, 'municipality', NULL),
        if(event_date_start IS NULL, 'date', NULL),
        if(m[6] = 0, 'total', NULL),
        if(psgc_code IS NULL AND province || municipality IS NOT NULL, 'code', NULL),
        if(event_date_start > event_date_end, 'order', NULL),
        if((m[1] > 0 OR m[2] > 0) AND m[3] > 0 AND abs(m[1] + m[2] - m[3]) >= 0.01, 'area', NULL),
        if(coalesce(year, 0) != year(event_date_start), 'year', NULL),
        if((m[4] > 0 OR m[5] > 0) AND m[6] > 0 AND abs(m[4] + m[5] - m[6]) > 1, 'loss_parts', NULL),
        if(list_min(m) < 0, 'negative', NULL),
        if(false IN [isfinite(measure) FOR measure IN stored], 'not_finite', NULL),
        if(province = 'UNKNOWN' OR municipality = 'UNKNOWN', 'unknown_place', NULL),
        if(event_date_start IS NOT NULL AND event_date_end IS NULL, 'end', NULL)] AS verdicts
    FROM measured)
SELECT record_id, [name FOR name IN verdicts IF name IS NOT NULL] AS broken_rules, loss_php
FROM judged
WHERE list_count(verdicts) > 0
