SELECT DISTINCT * EXCLUDE (record_id, loaded_at) FROM disasters
