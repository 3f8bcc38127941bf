-- The province summary of the relations `losses` and `registry`.
SELECT province, disaster_category, coalesce(loss, 0) AS total_losses_php,
    coalesce(affected, 0)::BIGINT AS total_farmers_affected,
    coalesce(registered, 0)::BIGINT AS total_registered_farmers,
    coalesce(affected / nullif(registered, 0) * 100, 0) AS pct_farmers_affected,
    number_of_events, coalesce(area, 0) AS total_rice_area
FROM (
    SELECT province, disaster_category, sum($finite(losses_php_grand_total)) AS loss,
        sum(farmers_affected) AS affected, count(*) AS number_of_events
    FROM losses GROUP BY ALL)
LEFT JOIN (
    SELECT province, sum(registered_rice_farmers) AS registered,
        sum($finite(total_declared_rice_area_ha)) AS area
    FROM registry GROUP BY ALL) USING (province)
ORDER BY round(loss, 2) DESC NULLS LAST, province NULLS LAST, disaster_category NULLS LAST
LIMIT 1000
