SELECT column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
    counts[3] AS distinct_count
FROM (SELECT [count(*), count(COLUMNS('.*')), count(DISTINCT COLUMNS('.*'))] AS '\0' FROM {value})
UNPIVOT (counts FOR column_name IN (*))
