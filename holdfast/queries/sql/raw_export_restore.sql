WITH records AS MATERIALIZED (
    SELECT *, row_number() OVER () AS record
    FROM (
        SELECT 'households' AS table_name, [unpack(alias(COLUMNS(*)))] AS names,
               [unpack(typeof(COLUMNS(*)))] AS types, [unpack(COLUMNS(*)::VARCHAR)] AS texts
        FROM households
        UNION ALL
        SELECT 'parties', [unpack(alias(COLUMNS(*)))], [unpack(typeof(COLUMNS(*)))],
               [unpack(COLUMNS(*)::VARCHAR)] FROM parties
        UNION ALL
        SELECT 'policies', [unpack(alias(COLUMNS(*)))], [unpack(typeof(COLUMNS(*)))],
               [unpack(COLUMNS(*)::VARCHAR)] FROM policies
        UNION ALL
        SELECT 'claims', [unpack(alias(COLUMNS(*)))], [unpack(typeof(COLUMNS(*)))],
               [unpack(COLUMNS(*)::VARCHAR)] FROM claims
        UNION ALL
        SELECT 'billing', [unpack(alias(COLUMNS(*)))], [unpack(typeof(COLUMNS(*)))],
               [unpack(COLUMNS(*)::VARCHAR)] FROM billing
        UNION ALL
        SELECT 'interactions', [unpack(alias(COLUMNS(*)))], [unpack(typeof(COLUMNS(*)))],
               [unpack(COLUMNS(*)::VARCHAR)] FROM interactions
        UNION ALL
        SELECT 'premium_quotes', [unpack(alias(COLUMNS(*)))], [unpack(typeof(COLUMNS(*)))],
               [unpack(COLUMNS(*)::VARCHAR)] FROM premium_quotes
    )
), cells AS (
    SELECT *, CASE WHEN trim(exported, ' ') IN ('', 'NULL', 'null') THEN NULL
                   WHEN kind = 'TIMESTAMP' THEN left(exported, 19)
                   ELSE trim(exported, ' ') END AS restored
    FROM (
        SELECT table_name, record, names[1] AS own_id, unnest(names) AS column_name,
               unnest(types) AS kind, unnest(texts) AS exported
        FROM records
    )
), judged AS (
    SELECT *, bool_or(
        coalesce(length(restored) > MAP {'state': 2, 'postal_code': 10}[column_name], false)
        OR restored IS NULL AND (
            column_name = own_id
            OR column_name IN ('party_id', 'policy_id') AND table_name <> 'premium_quotes'
        )
    ) OVER (PARTITION BY record) AS rejected
    FROM cells
), left_over AS (
    SELECT table_name, column_name, count(*) AS unmatched
    FROM (
        SELECT table_name, column_name, exported FROM judged
        EXCEPT ALL
        SELECT table_name, column_name, restored FROM judged WHERE NOT rejected
    )
    GROUP BY ALL
)
SELECT table_name, column_name, count(*) FILTER (NOT rejected) AS rows_loaded,
       count(*) FILTER (rejected) AS rows_rejected,
       count(*) FILTER (NOT rejected AND restored IS NULL) AS null_values,
       count(*) FILTER (NOT rejected AND regexp_matches(restored, '[\n\r]')) AS multiline_values,
       coalesce(any_value(unmatched), 0) AS unmatched_values
FROM judged LEFT JOIN left_over USING (table_name, column_name)
GROUP BY table_name, column_name
