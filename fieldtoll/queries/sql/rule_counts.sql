WITH rules (rule_name, wording) AS (VALUES
    ('province', 'Missing essential field (province)'),
    ('municipality', 'Missing essential field (municipality)'),
    ('year', 'Original Year column is not'), ('date', 'Unparseable date'),
    ('total', 'Missing or zero Grand Total'), ('code', 'PSGC code not found'),
    ('order', 'Date range invalid'), ('area', 'Area inconsistency')),
failures AS (
    SELECT $label(province) AS province, coalesce(rule_name, 'other') AS rule_name,
        losses_php_grand_total, count(*) OVER (PARTITION BY file_id, row_no) AS failed
    FROM $quarantine_table LEFT JOIN rules ON contains(error_reason, wording))
SELECT province, rule_name, count(*) AS row_count, count(*) FILTER (failed = 1) AS sole_cause_count,
    sum(losses_php_grand_total) AS loss_php
FROM failures
GROUP BY ALL
