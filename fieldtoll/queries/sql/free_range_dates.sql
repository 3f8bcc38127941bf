SELECT * EXCLUDE (anchor, opens, closes) FROM $free_readings
