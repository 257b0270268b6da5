-- Each customer beside all of its rollups, null where one has no row.
SELECT *
FROM curated_customers
LEFT JOIN policy_rollup USING (party_id)
LEFT JOIN claim_rollup USING (party_id)
LEFT JOIN billing_rollup USING (party_id)
LEFT JOIN web_rollup USING (party_id)
LEFT JOIN call_sentiment_rollup USING (party_id)
LEFT JOIN quote_rollup USING (party_id)
LEFT JOIN ai_signals USING (party_id)
