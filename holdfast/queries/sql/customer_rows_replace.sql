WITH arriving AS (
    SELECT table_name, field[place] AS owner
    FROM loadable_lines JOIN raw_columns ON table_name = target_table
    WHERE column_name = if(table_name = 'households', 'household_id', 'party_id')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY table_name, field[1])
), present (table_name, owner) AS (
    SELECT 'households', household_id FROM households
    UNION ALL SELECT 'parties', party_id FROM parties
    UNION ALL SELECT 'policies', party_id FROM policies
    UNION ALL SELECT 'claims', party_id FROM claims
    UNION ALL SELECT 'billing', party_id FROM billing
    UNION ALL SELECT 'interactions', party_id FROM interactions
    UNION ALL SELECT 'premium_quotes', party_id FROM premium_quotes
), marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM arriving a
        WHERE a.owner = r.owner
          AND a.table_name = if(r.table_name = 'households', 'households', 'parties')
    ) AS replaced
    FROM (SELECT *, false AS is_new FROM present UNION ALL SELECT *, true FROM arriving) r
)
SELECT table_name, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (NOT is_new AND replaced) AS rows_removed,
       count(*) FILTER (is_new AND replaced) AS rows_inserted,
       count(*) FILTER (is_new = replaced) AS rows_after
FROM marked GROUP BY table_name
