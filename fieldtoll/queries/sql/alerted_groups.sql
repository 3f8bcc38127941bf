SELECT *
FROM (
    SELECT province, municipality, disaster_name, start_year,
        sum(farmers_affected)::BIGINT AS farmers_affected
    FROM $tidy_records
    WHERE farmers_affected > 0 AND start_year IS NOT NULL AND disaster_name NOT IN ('', 'UNKNOWN')
    GROUP BY ALL)
JOIN $registered_farmers USING (province, municipality)
WHERE registered_rice_farmers BETWEEN 1 AND 5 * farmers_affected
