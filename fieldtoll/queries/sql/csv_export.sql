SELECT * EXCLUDE (loaded_at) REPLACE (
    nullif(province, '') AS province, nullif(municipality, '') AS municipality,
    nullif(psgc_code, '') AS psgc_code, nullif(commodity, '') AS commodity,
    nullif(disaster_type_raw, '') AS disaster_type_raw,
    nullif(disaster_category, '') AS disaster_category, nullif(disaster_name, '') AS disaster_name,
    nullif(sanitation_remarks, '') AS sanitation_remarks)
FROM $finite_records
