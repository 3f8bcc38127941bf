SELECT province, year(event_date_end)::INT AS end_year, count(*) AS record_count,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_days,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay_days,
    max(delay) AS max_delay_days, count(*) FILTER (delay > 90) AS late_records,
    coalesce(sum(loss) FILTER (delay > 90), 0) AS late_loss_php
FROM (SELECT *, (loaded_at::DATE - event_date_end)::INT AS delay FROM $tidy_records)
WHERE delay IS NOT NULL
GROUP BY 1, 2
