-- Every record with the registry figures of its place.
SELECT d.* EXCLUDE (loaded_at), farmers AS registered_rice_farmers,
    area AS total_declared_rice_area_ha,
    CASE WHEN farmers > 0 THEN round(farmers_affected / farmers * 100 * 100) / 100 END
        AS percentage_farmers_affected
FROM $finite_records AS d
LEFT JOIN (
    SELECT upper(province) AS p, upper(municipality) AS m,
        coalesce(sum(registered_rice_farmers), 0)::BIGINT AS farmers,
        coalesce(sum($finite(total_declared_rice_area_ha)), 0) AS area
    FROM farmer_registry
    GROUP BY ALL) ON upper(province) = p AND upper(municipality) = m
