SELECT DISTINCT psgc_code, total_loss_php, incident_count FROM $base_map
