SELECT file_id, feature_no::INT AS feature_no,
    feature -> 'properties' ->> 'adm2_en' AS province_name,
    feature -> 'properties' ->> 'adm3_en' AS municipality_name,
    feature -> 'properties' ->> 'adm3_psgc' AS psgc_code,
    feature -> 'geometry' ->> 'type' AS geometry_type,
    CASE WHEN json_type(feature -> 'geometry') = 'OBJECT' THEN (feature -> 'geometry')::TEXT END
        AS geometry_geojson
FROM (
    SELECT file_id, unnest(features) AS feature, generate_subscripts(features, 1) AS feature_no
    FROM (
        SELECT file_id, (try_cast(content AS JSON) -> 'features')::JSON[] AS features
        FROM boundary_files))
