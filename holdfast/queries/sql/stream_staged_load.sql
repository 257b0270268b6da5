SELECT l.target_table, l.file_name, coalesce(reason, 'LOADED') AS outcome, count(*) AS line_count
FROM staged_fields l LEFT JOIN staged_rejects USING (line_id)
GROUP BY ALL
