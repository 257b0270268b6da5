-- The position and type of every column of the raw tables.
SELECT table_name, ordinal_position AS place, column_name, data_type
FROM information_schema.columns
WHERE table_name IN (
    'households', 'parties', 'policies', 'claims', 'billing', 'interactions', 'premium_quotes'
)
