SELECT row_number() OVER (ORDER BY event_date_start DESC, province, municipality, record_id)
    AS row_no, * EXCLUDE (loaded_at), NULL::BIGINT AS registered_rice_farmers,
    NULL::DOUBLE AS total_declared_rice_area_ha, NULL::DOUBLE AS percentage_farmers_affected
FROM $finite_records
WHERE upper(municipality) = 'TARSIWEN' AND year = 2022 AND quarter(event_date_start) = 4
QUALIFY row_no <= 50000
