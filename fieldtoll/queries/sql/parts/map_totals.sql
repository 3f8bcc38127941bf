-- The map measures of some finite records, per request and upper-cased place.
SELECT request_id, upper(province) AS province, upper(municipality) AS municipality,
    sum(losses_php_grand_total) AS losses_php_grand_total,
    sum(farmers_affected)::BIGINT AS farmers_affected,
    sum(COLUMNS('^area_')), sum(COLUMNS('_production_cost|_farm_gate')),
    list_sort(list(DISTINCT commodity), 'ASC', 'NULLS LAST') AS commodities_affected
FROM {value}
GROUP BY 1, 2, 3
