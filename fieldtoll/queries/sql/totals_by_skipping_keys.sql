SELECT year(event_date_start)::INT AS start_year, upper(province) AS province_upper,
    count(*) AS record_count, sum(coalesce($finite(losses_php_grand_total), 0)) AS total_loss_php
FROM $appended_loss_table
GROUP BY ALL
