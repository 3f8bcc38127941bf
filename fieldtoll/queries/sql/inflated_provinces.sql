WITH tidy AS (
    SELECT $label(province) AS province, $label(municipality) AS municipality,
        coalesce(registered_rice_farmers, 0) AS farmers
    FROM farmer_registry),
classed AS (
    SELECT *, CASE WHEN municipality = 'GRAND TOTAL' THEN 'total'
        WHEN row_number() OVER (PARTITION BY province, municipality, farmers) > 1 THEN 'repeat'
        ELSE 'first' END AS kind
    FROM tidy),
affected AS (SELECT province, sum(farmers_affected) AS claimed FROM $tidy_records GROUP BY 1)
SELECT province, sum(farmers)::BIGINT AS stored_farmers,
    sum(if(kind = 'total', farmers, 0))::BIGINT AS in_total_rows,
    sum(if(kind = 'repeat', farmers, 0))::BIGINT AS in_repeated_rows,
    sum(if(kind = 'first', farmers, 0))::BIGINT AS corrected_farmers,
    coalesce(max(claimed), 0)::BIGINT AS farmers_affected,
    if(stored_farmers > 0, farmers_affected / stored_farmers, NULL) AS stored_share,
    if(corrected_farmers > 0, farmers_affected / corrected_farmers, NULL) AS corrected_share
FROM classed LEFT JOIN affected USING (province)
GROUP BY province
