list_sort([
    'year', 'event_date_start', 'event_date_end', 'province', 'municipality', 'psgc_code',
    'commodity', 'disaster_type_raw', 'disaster_category', 'disaster_name',
    'area_partially_damaged_ha', 'area_totally_damaged_ha', 'area_total_affected_ha',
    'farmers_affected', 'volume_loss_mt', 'losses_php_production_cost', 'losses_php_farm_gate',
    'losses_php_grand_total', 'sanitation_remarks'])
