SELECT column_name, list_contains($record_columns, column_name) AS is_record_column,
    count(*) AS file_count, min(arrived_at)::DATE AS first_seen, max(arrived_at)::DATE AS last_seen,
    sum(len(records))::BIGINT AS row_count,
    sum(len([1 FOR fields IN records IF fields[list_position(header, column_name)] != '']))::BIGINT
        AS filled_count
FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM $split_files(record_files))
WHERE well_formed AND file_name[-4:] IN ('.csv', '.CSV')
GROUP BY column_name
