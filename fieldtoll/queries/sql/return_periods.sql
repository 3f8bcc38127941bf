WITH years AS (
    SELECT province, municipality, start_year, sum(loss) AS loss_php
    FROM $tidy_records
    WHERE province IS NOT NULL AND municipality IS NOT NULL AND start_year IS NOT NULL AND loss > 0
    GROUP BY ALL),
observed AS (SELECT max(start_year) - min(start_year) + 1 AS span FROM years)
SELECT y.*, count(*) FILTER (round(o.loss_php, 2) >= round(y.loss_php, 2)) AS years_at_or_above,
    ((FROM observed) + 1) / years_at_or_above AS return_period_years,
    sum(o.loss_php) / (FROM observed) AS average_annual_loss_php
FROM years AS y JOIN years AS o ON o.province = y.province AND o.municipality = y.municipality
GROUP BY y.province, y.municipality, y.start_year, y.loss_php
