SELECT year, province, count(*) AS record_count, sum(loss) AS total_loss_php
FROM $tidy_records
GROUP BY ALL
