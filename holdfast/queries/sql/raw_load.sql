SELECT table_name AS target_table,
       (SELECT count(DISTINCT file_name) FROM staged_lines WHERE target_table = table_name)
           AS files,
       (SELECT count(*) FROM loadable_lines WHERE target_table = table_name) AS rows_loaded,
       (SELECT count(*) FROM staged_rejects WHERE target_table = table_name) AS rows_rejected
FROM raw_columns WHERE place = 1
