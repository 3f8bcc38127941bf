-- Both directions of every pair of codes that share a vertex, and each known code with itself.
WITH features AS $boundary_features,
corners AS (
    SELECT DISTINCT psgc_code, unnest(flatten(CASE geometry_type
        WHEN 'Polygon' THEN try_cast(geometry_geojson -> 'coordinates' AS DOUBLE[][][])
        WHEN 'MultiPolygon'
            THEN flatten(try_cast(geometry_geojson -> 'coordinates' AS DOUBLE[][][][]))
        END)) AS vertex
    FROM features)
SELECT a.psgc_code AS code, b.psgc_code AS neighbour
FROM corners AS a JOIN corners AS b USING (vertex)
UNION
SELECT psgc_code, psgc_code FROM features
