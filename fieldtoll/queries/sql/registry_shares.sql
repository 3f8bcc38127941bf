SELECT record_id, province, municipality, farmers_affected, registered_rice_farmers,
    total_declared_rice_area_ha, percentage_farmers_affected
FROM $related_records
