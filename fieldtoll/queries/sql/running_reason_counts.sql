SELECT error_reason, count(*) AS row_count, count(DISTINCT file_id) AS file_count,
    min(arrived_at)::DATE AS first_seen, max(arrived_at)::DATE AS last_seen
FROM $quarantine_table JOIN error_files USING (file_id)
GROUP BY error_reason
