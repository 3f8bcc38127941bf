SELECT province, week_start, count(*) AS record_count, sum(loss) AS total_loss_php,
    coalesce(sum(farmers_affected), 0)::BIGINT AS farmers_affected,
    count(*) FILTER (loaded_at::DATE - week_start > 90) AS late_records
FROM (
    SELECT *, event_date_start - (isodow(event_date_start) - 1)::INT AS week_start
    FROM $tidy_records)
WHERE week_start IS NOT NULL
GROUP BY ALL
