WITH reports AS (
    SELECT d.*, coalesce(canonical, municipality) AS current_name
    FROM $tidy_records AS d LEFT JOIN $alias_rules ON variant = municipality
    WHERE disaster_name NOT IN ('', 'UNKNOWN') AND start_year IS NOT NULL),
features AS (
    SELECT psgc_code AS code, $label(province_name) AS province, $label(municipality_name) AS name
    FROM $boundary_features
    WHERE psgc_code IS NOT NULL),
claims AS (
    SELECT record_id, disaster_name, start_year, loss, code, sum(weight) AS weight
    FROM (
        SELECT r.*, code, 1 AS weight
        FROM reports AS r JOIN features ON try_cast(psgc_code AS DOUBLE) = try_cast(code AS DOUBLE)
        UNION SELECT r.*, code, 2
        FROM reports AS r JOIN features AS f
            ON f.province = r.province AND name IN (municipality, current_name))
    GROUP BY ALL),
hits AS (
    SELECT disaster_name, start_year, code AS psgc_code, sum(loss) AS loss
    FROM (
        FROM claims
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY weight DESC, code) = 1)
    GROUP BY ALL),
borders AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS neighbours
    FROM $neighbouring_codes
    WHERE code != neighbour)
SELECT h.disaster_name, h.start_year, code AS psgc_code, neighbours,
    count(*) AS neighbours_hit, avg(loss) AS neighbour_loss_php
FROM borders JOIN hits AS h ON h.psgc_code = neighbour
WHERE NOT EXISTS (
    FROM claims AS own
    WHERE own.disaster_name = h.disaster_name AND own.start_year = h.start_year
        AND own.code = borders.code)
GROUP BY 1, 2, 3, 4
HAVING neighbours_hit >= 3 AND neighbours_hit > neighbours / 2
