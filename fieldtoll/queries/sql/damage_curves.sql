SELECT commodity, disaster_category, count(*) AS record_count,
    avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) AS intercept,
    covar_pop(x, y) / var_pop(x) AS slope,
    CASE WHEN count(DISTINCT y) > 1 THEN corr(x, y) ^ 2 END AS r_squared
FROM (
    SELECT *, ln(area_total_affected_ha) AS x, ln(loss) AS y
    FROM $tidy_records WHERE loss > 0 AND area_total_affected_ha > 0)
WHERE commodity IS NOT NULL AND disaster_category IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 10 AND count(DISTINCT x) > 1
