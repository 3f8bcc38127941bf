WITH passing AS (
    SELECT 1 AS request_id, * FROM $finite_records
    WHERE upper(province) = 'UPPER VELMORA' AND upper(disaster_category) = 'TYPHOON'
        AND event_date_end >= DATE '2014-09-20' AND event_date_start <= DATE '2022-11-29')
SELECT b.*, if(request_id IS NULL, 0, COLUMNS('^(losses|farmers|area)_')),
    coalesce(commodities_affected, []) AS commodities_affected
FROM $base_map AS b
LEFT JOIN $map_totals(passing) ON upper(province_name) IS NOT DISTINCT FROM province
    AND upper(municipality_name) IS NOT DISTINCT FROM municipality
WHERE upper(province_name) = 'UPPER VELMORA'
