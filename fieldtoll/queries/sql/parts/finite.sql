CASE WHEN isfinite({value}) THEN {value} END
