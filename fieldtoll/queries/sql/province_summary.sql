WITH losses AS (FROM disasters), registry AS (FROM farmer_registry)
SELECT * FROM $ranked_groups
