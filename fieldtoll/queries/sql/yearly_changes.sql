WITH years AS (
    SELECT province, municipality, year, sum(loss) AS loss_php
    FROM $tidy_records
    WHERE province IS NOT NULL AND municipality IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL)
SELECT y.*, max(p.loss_php) FILTER (p.year = y.year - 1) AS previous_loss_php,
    CASE WHEN round(previous_loss_php, 2) > 0
        THEN (y.loss_php - previous_loss_php) / previous_loss_php * 100 END AS change_pct,
    sum(p.loss_php) AS cumulative_loss_php
FROM years AS y
JOIN years AS p ON p.province = y.province AND p.municipality = y.municipality AND p.year <= y.year
GROUP BY y.province, y.municipality, y.year, y.loss_php
