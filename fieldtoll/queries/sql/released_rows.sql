SELECT file_id, row_no, k.province, k.municipality, code AS psgc_code, event_date_start,
    losses_php_grand_total
FROM $quarantine_table AS q
LEFT JOIN $alias_rules ON variant = $label(q.municipality)
JOIN $known_places AS k
    ON k.province = $label(q.province)
    AND k.municipality = coalesce(canonical, $label(q.municipality))
WHERE code IS NOT NULL AND error_reason LIKE 'PSGC code not found%'
    AND NOT regexp_matches(error_reason, '; (Date range invalid|Area inconsistency)')
