-- The loss table as the reports see it.
SELECT * REPLACE (
    $label(province) AS province,
    $label(municipality) AS municipality,
    $label(commodity) AS commodity,
    $label(disaster_type_raw) AS disaster_type_raw,
    $label(disaster_category) AS disaster_category,
    $label(disaster_name) AS disaster_name),
    coalesce(losses_php_grand_total, 0) AS loss,
    year(event_date_start)::INT AS start_year
FROM $finite_records
