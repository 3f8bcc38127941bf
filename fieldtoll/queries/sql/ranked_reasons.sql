SELECT error_reason, count(*) AS row_count, rank() OVER (ORDER BY count(*) DESC) AS frequency_rank
FROM $quarantine_table
GROUP BY error_reason
