WITH RECURSIVE near AS MATERIALIZED $neighbouring_codes,
hits AS MATERIALIZED (
    SELECT disaster_name, start_year, psgc_code, count(*) AS record_count
    FROM $tidy_records
    WHERE disaster_name NOT IN ('', 'UNKNOWN') AND start_year IS NOT NULL
        AND psgc_code IN (SELECT code FROM near)
    GROUP BY ALL),
reached AS (
    SELECT *, psgc_code AS other FROM hits
    UNION
    SELECT r.* EXCLUDE (other), neighbour
    FROM reached AS r
    JOIN near ON code = other
    JOIN hits AS h ON (h.disaster_name = r.disaster_name AND h.start_year = r.start_year
        AND h.psgc_code = neighbour))
SELECT * EXCLUDE (other), min(other) AS footprint_code, count(*) AS footprint_size
FROM reached
GROUP BY ALL
