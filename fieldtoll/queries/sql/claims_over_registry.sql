SELECT *, if(registered_rice_farmers IS NULL, 'unregistered', 'over') AS finding
FROM (
    SELECT province, municipality, disaster_name, start_year, count(*) AS record_count,
        sum(farmers_affected)::BIGINT AS claimed_farmers
    FROM $tidy_records
    WHERE commodity = 'RICE' AND farmers_affected > 0
        AND province IS NOT NULL AND municipality IS NOT NULL AND start_year IS NOT NULL
    GROUP BY ALL)
LEFT JOIN $registered_farmers USING (province, municipality)
WHERE registered_rice_farmers IS NULL OR claimed_farmers > registered_rice_farmers
