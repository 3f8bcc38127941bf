SELECT province, year,
    row_number() OVER (peers ORDER BY round(loss_php, 2) DESC, municipality)::INT AS place_rank,
    municipality, loss_php, farmers_affected,
    CASE WHEN sum(loss_php) OVER peers > 0 THEN loss_php / sum(loss_php) OVER peers END
        AS share_of_province
FROM (
    SELECT province, municipality, year, sum(loss) AS loss_php,
        coalesce(sum(farmers_affected), 0)::BIGINT AS farmers_affected
    FROM $tidy_records
    WHERE province IS NOT NULL AND municipality IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL)
WINDOW peers AS (PARTITION BY province, year)
QUALIFY place_rank <= 5
