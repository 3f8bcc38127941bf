SELECT province, event_date_start + day::INT AS event_day, count(*) AS open_records,
    count(DISTINCT municipality) AS municipalities_affected,
    coalesce(sum(farmers_affected), 0)::BIGINT AS farmers_affected
FROM (SELECT *, unnest(range(event_date_end - event_date_start + 1)) AS day FROM $tidy_records)
WHERE province IS NOT NULL
GROUP BY ALL
