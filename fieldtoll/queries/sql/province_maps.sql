SELECT province_name, count(*) AS feature_count,
    list(municipality_name ORDER BY municipality_name NULLS LAST) AS municipality_names,
    sum(total_loss_php) AS total_loss_php,
    to_json({type: 'FeatureCollection', features: list({
        type: 'Feature', geometry: geometry_geojson::JSON,
        properties: struct_pack(
            municipality_name, province_name, psgc_code, total_loss_php, incident_count)
        } ORDER BY municipality_name NULLS LAST, file_id, feature_no)})::TEXT AS collection
FROM $base_map
GROUP BY province_name
