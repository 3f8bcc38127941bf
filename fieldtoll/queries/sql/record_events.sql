-- Labels spread along the links from every record that has no link to a lower number.
WITH RECURSIVE near AS MATERIALIZED $neighbouring_codes,
used AS MATERIALIZED (FROM $tidy_records WHERE event_date_start <= event_date_end),
links AS MATERIALIZED (
    SELECT a.record_id AS one, b.record_id AS other
    FROM used AS a
    JOIN near ON code = a.psgc_code
    JOIN used AS b ON b.psgc_code = neighbour AND b.disaster_category = a.disaster_category
        AND a.event_date_start <= b.event_date_end AND b.event_date_start <= a.event_date_end),
reached AS (
    SELECT one AS record_id, one AS origin FROM links GROUP BY one HAVING one = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links ON one = record_id WHERE other > origin)
SELECT record_id, min(origin) AS event_id, count(*) OVER (PARTITION BY min(origin)) AS event_records
FROM reached
GROUP BY record_id
