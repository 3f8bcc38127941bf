SELECT grouping(province, disaster_category, commodity, year, quarter)::INT AS rolled_up,
    province, disaster_category, commodity, year, quarter, count(*) AS record_count,
    coalesce(sum(losses_php_grand_total), 0) AS total_loss_php,
    coalesce(sum(farmers_affected), 0)::BIGINT AS farmers_affected
FROM (
    SELECT upper(COLUMNS('province|disaster_category|commodity')), year,
        quarter(event_date_start)::INT AS quarter, losses_php_grand_total, farmers_affected
    FROM $finite_records)
GROUP BY CUBE (province, disaster_category, commodity, year, quarter)
