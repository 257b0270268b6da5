WITH priced (record_kind, record_id, party_id, line, premium) AS (
    SELECT 'POLICY', policy_id, party_id, line_of_business, premium_amount FROM policies
    UNION
    SELECT 'QUOTE', quote_id, party_id, line_of_business, quoted_premium FROM premium_quotes
)
SELECT record_kind, record_id, party_id, nullif(upper(trim(line, ' ')), '') AS line_of_business,
       premium,
       if(line_of_business NOT IN ('AUTO', 'HOME', 'UMBRELLA', 'RENTERS'), ['BAD_LINE'], [])
       || if(premium <= 0, ['BAD_PREMIUM'], []) AS issues
FROM priced
