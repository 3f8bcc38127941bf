SELECT disaster_name, start_year, min(event_date_start) AS first_day,
    greatest(max(event_date_start), max(event_date_end)) AS last_day, count(*) AS record_count,
    count(DISTINCT province) AS provinces_hit,
    count(DISTINCT province || chr(0) || municipality) AS places_hit, sum(loss) AS total_loss_php,
    coalesce(sum(farmers_affected), 0)::BIGINT AS farmers_affected,
    first(province ORDER BY round(province_loss, 2) DESC, province) FILTER (province IS NOT NULL)
        AS worst_province
FROM (
    SELECT *, sum(loss) OVER (PARTITION BY disaster_name, start_year, province) AS province_loss
    FROM $tidy_records)
WHERE start_year IS NOT NULL AND disaster_name NOT IN ('', 'UNKNOWN')
GROUP BY ALL
