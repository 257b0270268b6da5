-- Each data line with its list of field values.
SELECT *,
       [
           if(value IN ('', 'NULL', 'null'), NULL, value)
           FOR value IN [
               trim(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ' ')
               FOR field IN [
                   trim(piece[:-2], ' ')
                   FOR piece IN regexp_extract_all(line_text || ',', ' *"([^"]|"")*" *,|[^,]*,')
               ]
           ]
       ] AS field
FROM staged_lines
WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
  AND target_table IN (SELECT table_name FROM raw_columns)
