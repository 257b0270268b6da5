-- One row per violation among the candidates, and whether suppression lets it through.
WITH actions AS (
    SELECT *, (party_id, action_type) IN (
        SELECT (party_id, action_type) FROM recommended_actions
    ) AS recommended
    FROM action_scores
)
SELECT 'g1_open_claim_cross_sell' AS check_name, party_id, recommended
FROM actions JOIN claims USING (party_id)
WHERE category = 'CROSS_SELL' AND claim_status IN ('OPEN', 'REOPENED')
UNION ALL
SELECT 'g2_litigation_hold', party_id, recommended FROM actions JOIN claims USING (party_id)
WHERE claim_status = 'OPEN' AND fault_indicator = 'AT_FAULT' AND reserve_amount > 2 * paid_amount
UNION ALL
SELECT 'g3_missing_reason_codes', party_id, recommended FROM actions WHERE reason_codes[1] IS NULL
UNION ALL
SELECT 'g4_missing_reason_text', party_id, recommended FROM actions WHERE reason_text IS NULL
UNION ALL
SELECT 'g5_collections_cross_sell', party_id, recommended FROM actions JOIN billing USING (party_id)
WHERE category = 'CROSS_SELL' AND billing_status = 'COLLECTIONS'
