SELECT party_id, 'DENIED_CLAIM' AS kind, claim_id AS item_id, count(*) AS deliveries
FROM claims WHERE claim_status = 'DENIED' GROUP BY ALL
UNION ALL
SELECT party_id, 'DISTRESSED_BILL', billing_id, count(*)
FROM curated_billing WHERE payment_distress_flag GROUP BY ALL
