SELECT * FROM staged_fields ANTI JOIN staged_rejects USING (line_id)
