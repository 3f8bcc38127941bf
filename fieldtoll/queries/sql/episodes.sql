-- Consecutive days keep the same distance from their rank.
WITH days AS (
    SELECT *, event_date_start + step::INT AS day
    FROM (SELECT *, unnest(range(event_date_end - event_date_start + 1)) AS step FROM $tidy_records)
    WHERE province IS NOT NULL AND municipality IS NOT NULL),
runs AS (
    SELECT *, day - dense_rank() OVER (
        PARTITION BY province, municipality, disaster_category ORDER BY day)::INT AS run
    FROM days)
SELECT province, municipality, disaster_category, min(day) AS episode_start,
    max(day) AS episode_end, count(DISTINCT day)::INT AS length_days,
    count(*) FILTER (step = 0) AS record_count, sum(loss) FILTER (step = 0) AS total_loss_php
FROM runs
GROUP BY province, municipality, disaster_category, run
