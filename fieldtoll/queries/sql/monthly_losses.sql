SELECT province, disaster_category, date_trunc('month', event_date_start + day::INT)::DATE
    AS month_start, count(DISTINCT record_id) AS record_count, sum(loss / days) AS loss_php
FROM (
    SELECT *, unnest(range(days)) AS day
    FROM (SELECT *, greatest(event_date_end - event_date_start, 0) + 1 AS days FROM $tidy_records)
    WHERE event_date_start IS NOT NULL)
GROUP BY ALL
