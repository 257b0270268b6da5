WITH cells AS (
    SELECT *, field[place] AS value, regexp_full_match(value, '[+-]?\d+(\.\d+)?') AS is_number
    FROM staged_fields JOIN raw_columns ON table_name = target_table
), checked AS (
    SELECT *, CASE
        WHEN length(regexp_replace(line_text, '[^"]', '', 'g')) % 2 = 1 THEN 'BAD_QUOTING'
        WHEN value IS NOT NULL AND NOT coalesce(CASE
            WHEN data_type = 'DATE' THEN try_cast(value AS DATE)::VARCHAR = value
            WHEN data_type = 'TIMESTAMP'
                THEN strftime(try_cast(value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = value
            WHEN data_type = 'BIGINT' THEN is_number AND try_cast(value AS BIGINT) IS NOT NULL
            WHEN data_type = 'DECIMAL(12,2)'
                THEN is_number AND try_cast(value AS DECIMAL(12, 2)) IS NOT NULL
            WHEN data_type = 'DECIMAL(5,4)'
                THEN is_number AND try_cast(value AS DECIMAL(5, 4)) IS NOT NULL
            WHEN column_name = 'state' THEN length(value) <= 2
            WHEN column_name = 'postal_code' THEN length(value) <= 10
            ELSE true
        END, false) THEN 'BAD_VALUE'
        WHEN value IS NULL AND (
            place = 1 OR column_name IN ('party_id', 'policy_id') AND table_name <> 'premium_quotes'
        ) THEN 'MISSING_KEY'
    END AS reason
    FROM cells
)
SELECT line_id, target_table, file_name, line_no, line_text, reason,
       if(reason = 'BAD_QUOTING', NULL, column_name) AS column_name
FROM checked WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY reason, place) = 1
