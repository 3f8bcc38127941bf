SELECT file_id, feature_no::INT AS feature_no,
    list_sort(coalesce(json_keys(feature -> 'properties'), [])) AS property_names,
    nullif((feature -> 'properties')::TEXT, 'null') AS properties_json,
    nullif((feature -> 'geometry')::TEXT, 'null') AS geometry_json
FROM (
    SELECT file_id, unnest(features) AS feature, generate_subscripts(features, 1) AS feature_no
    FROM (
        SELECT file_id, (try_cast(content AS JSON) -> 'features')::JSON[] AS features
        FROM boundary_files))
