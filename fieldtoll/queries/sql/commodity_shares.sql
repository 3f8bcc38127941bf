SELECT province, commodity, loss_php, loss_php / sum(loss_php) OVER peers AS share,
    sum(loss_php) OVER (peers ORDER BY round(loss_php, 2) DESC, commodity NULLS LAST)
        / sum(loss_php) OVER peers AS cumulative_share, loss_per_unit
FROM (
    SELECT province, commodity, sum(loss) AS loss_php,
        sum(loss) FILTER (area_total_affected_ha > 0)
            / sum(area_total_affected_ha) FILTER (area_total_affected_ha > 0) AS loss_per_unit
    FROM $tidy_records WHERE loss > 0 GROUP BY ALL)
WINDOW peers AS (PARTITION BY province)
