SELECT *
FROM $boundary_features
QUALIFY row_number() OVER (
    PARTITION BY province_name, municipality_name, psgc_code, geometry_geojson
    ORDER BY file_id, feature_no) = 1
