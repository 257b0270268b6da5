WITH worst AS (
    SELECT party_id, claim_id, days_open FROM curated_claims WHERE days_open > 0
    QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY days_open DESC, claim_id) = 1
)
SELECT party_id, (DATE '2026-10-04' - created_at::DATE) / 365 AS tenure,
       claim_id AS worst_claim_id, coalesce(days_open, 0) AS claim_days,
       claim_days > 30 AS claim_frustrated,
       ARRAY(
           SELECT c.claim_id FROM claims c
           WHERE c.party_id = p.party_id AND claim_status = 'DENIED' ORDER BY 1
       ) AS denied_claim_ids,
       ARRAY(
           SELECT billing_id FROM curated_billing b
           WHERE b.party_id = p.party_id AND payment_distress_flag ORDER BY 1
       ) AS distressed_bill_ids
FROM parties p LEFT JOIN worst USING (party_id)
