SELECT $label(province) AS province, $label(municipality) AS municipality,
    coalesce(sum(registered_rice_farmers), 0)::BIGINT AS registered_rice_farmers
FROM farmer_registry
GROUP BY 1, 2
