-- A chain with more steps than there are aliases has entered a circle.
WITH RECURSIVE steps AS MATERIALIZED (FROM $alias_rules WHERE variant != canonical),
walked AS (
    SELECT variant, canonical AS name, 1 AS hops FROM steps
    UNION ALL
    SELECT w.variant, canonical, hops + 1
    FROM walked AS w JOIN steps AS s ON s.variant = name
    WHERE hops <= (SELECT count(*) FROM steps))
SELECT row_id, s.variant AS municipality, name AS current_name, hops, name IS NULL AS circular
FROM loss_rows AS r
JOIN steps AS s ON s.variant = $label(r.municipality)
LEFT JOIN (FROM walked WHERE name NOT IN (SELECT variant FROM steps)) AS w ON w.variant = s.variant
