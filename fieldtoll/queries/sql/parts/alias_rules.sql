SELECT $label(variant_name) AS variant, $label(canonical_name) AS canonical
FROM place_aliases
QUALIFY row_number() OVER (PARTITION BY variant ORDER BY alias_no DESC) = 1
