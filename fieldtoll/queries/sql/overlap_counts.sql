WITH used AS (FROM $tidy_records WHERE event_date_start <= event_date_end)
SELECT a.record_id, count(*) AS overlap_count,
    count(*) FILTER (a.disaster_name = b.disaster_name) AS same_disaster_count
FROM used AS a JOIN used AS b USING (province, municipality, commodity)
WHERE a.record_id != b.record_id
    AND a.event_date_start <= b.event_date_end AND b.event_date_start <= a.event_date_end
GROUP BY ALL
