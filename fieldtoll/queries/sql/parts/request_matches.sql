SELECT q.request_id, coalesce(q.row_limit, 10000) AS row_limit, d.*
FROM dashboard_requests AS q
JOIN $finite_records AS d
    ON (coalesce(q.province, '') = '' OR upper(q.province) = upper(d.province))
    AND (coalesce(q.municipality, '') = '' OR upper(q.municipality) = upper(d.municipality))
    AND (coalesce(q.disaster_category, '') = ''
        OR upper(q.disaster_category) = upper(d.disaster_category))
    AND (coalesce(q.disaster_name, '') = '' OR upper(q.disaster_name) = upper(d.disaster_name))
    AND (coalesce(q.commodity, '') = '' OR upper(q.commodity) = upper(d.commodity))
    AND (q.quarter IS NULL OR q.quarter = quarter(d.event_date_start))
    AND (q.year IS NULL OR q.year = d.year AND q.year BETWEEN 1900 AND 2100)
    AND (q.start_date IS NULL OR d.event_date_end >= q.start_date)
    AND (q.end_date IS NULL OR d.event_date_start <= q.end_date)
