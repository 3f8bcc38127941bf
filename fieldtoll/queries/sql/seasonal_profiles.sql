SELECT * EXCLUDE (years_with_records),
    list_grade_up([round(q, 2) FOR q IN [q1_loss_php, q2_loss_php, q3_loss_php, q4_loss_php]],
        'DESC')[1]::INT AS peak_quarter, years_with_records
FROM (
    SELECT province, disaster_category,
        coalesce(sum(loss) FILTER (quarter(event_date_start) = 1), 0) AS q1_loss_php,
        coalesce(sum(loss) FILTER (quarter(event_date_start) = 2), 0) AS q2_loss_php,
        coalesce(sum(loss) FILTER (quarter(event_date_start) = 3), 0) AS q3_loss_php,
        coalesce(sum(loss) FILTER (quarter(event_date_start) = 4), 0) AS q4_loss_php,
        count(DISTINCT start_year) AS years_with_records
    FROM $tidy_records WHERE event_date_start IS NOT NULL GROUP BY ALL)
