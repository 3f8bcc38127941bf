WITH unknown AS (
    SELECT province, municipality, count(*) AS row_count
    FROM $normalized_text ANTI JOIN $known_places USING (province, municipality)
    WHERE province IS NOT NULL AND municipality IS NOT NULL
    GROUP BY ALL),
nearest AS (
    SELECT province, u.municipality, k.municipality AS candidate,
        $edit_distance([u.municipality, k.municipality]) AS distance
    FROM unknown AS u JOIN $known_places AS k USING (province)
    WHERE candidate NOT IN ('', 'NAN') AND distance <= 2
    QUALIFY rank() OVER (PARTITION BY province, u.municipality ORDER BY distance) = 1)
SELECT province, municipality, row_count, min(candidate) AS suggested_name,
    min(distance)::INT AS distance, count(candidate) AS tied_names
FROM unknown LEFT JOIN nearest USING (province, municipality)
GROUP BY ALL
