SELECT 'curated_customers' AS table_name, count(*) AS row_count,
       count(DISTINCT party_id) AS party_count, 0::BIGINT AS flagged_rows
FROM curated_customers
UNION ALL
SELECT 'curated_policies', count(*), count(DISTINCT party_id), count(*) FILTER (rate_shock_flag)
FROM curated_policies
UNION ALL
SELECT 'curated_claims', count(*), count(DISTINCT party_id), count(*) FILTER (unresolved_flag)
FROM curated_claims
UNION ALL
SELECT 'curated_billing', count(*), count(DISTINCT party_id),
       count(*) FILTER (payment_distress_flag)
FROM curated_billing
UNION ALL
SELECT 'curated_web_sessions', count(*), count(DISTINCT party_id), count(*) FILTER (risk_page_flag)
FROM curated_web_sessions
UNION ALL
SELECT 'curated_quotes', count(*), count(DISTINCT party_id), 0 FROM premium_quotes
UNION ALL
SELECT 'curated_interactions', count(*), count(DISTINCT party_id), 0 FROM interactions
