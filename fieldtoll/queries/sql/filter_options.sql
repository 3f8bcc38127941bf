SELECT field, upper(stored) AS option_value, count(*) AS record_count,
    min(event_date_start) AS first_start, max(event_date_start) AS last_start
FROM disasters UNPIVOT (
    stored FOR field IN (province, municipality, disaster_category, disaster_name, commodity))
WHERE stored != ''
GROUP BY ALL
