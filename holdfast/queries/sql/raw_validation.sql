WITH ids (check_name, id) AS (
    SELECT 'households.household_id', household_id FROM households
    UNION ALL SELECT 'parties.party_id', party_id FROM parties
    UNION ALL SELECT 'policies.policy_id', policy_id FROM policies
    UNION ALL SELECT 'claims.claim_id', claim_id FROM claims
    UNION ALL SELECT 'billing.billing_id', billing_id FROM billing
    UNION ALL SELECT 'interactions.interaction_id', interaction_id FROM interactions
    UNION ALL SELECT 'premium_quotes.quote_id', quote_id FROM premium_quotes
), pointers (check_name, target, id) AS (
    SELECT 'parties.household_id', 'households.household_id', household_id FROM parties
    UNION ALL SELECT 'policies.party_id', 'parties.party_id', party_id FROM policies
    UNION ALL SELECT 'claims.policy_id', 'policies.policy_id', policy_id FROM claims
    UNION ALL SELECT 'claims.party_id', 'parties.party_id', party_id FROM claims
    UNION ALL SELECT 'billing.policy_id', 'policies.policy_id', policy_id FROM billing
    UNION ALL SELECT 'billing.party_id', 'parties.party_id', party_id FROM billing
    UNION ALL SELECT 'interactions.party_id', 'parties.party_id', party_id FROM interactions
    UNION ALL SELECT 'interactions.related_policy_id', 'policies.policy_id', related_policy_id
              FROM interactions WHERE related_policy_id IS NOT NULL
    UNION ALL SELECT 'interactions.related_claim_id', 'claims.claim_id', related_claim_id
              FROM interactions WHERE related_claim_id IS NOT NULL
    UNION ALL SELECT 'premium_quotes.party_id', 'parties.party_id', party_id
              FROM premium_quotes WHERE party_id IS NOT NULL
), followed AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM ids WHERE ids.check_name = target AND ids.id = p.id) AS lost
    FROM pointers p
)
SELECT check_name, 'UNIQUE' AS kind, count(*) AS rows_checked,
       count(*) - count(DISTINCT id) AS violations, []::VARCHAR[] AS orphan_values,
       violations = 0 AS passed
FROM ids GROUP BY check_name
UNION ALL
SELECT check_name, 'REFERENCE', count(*), count(*) FILTER (lost) AS violations,
       if(violations <= 5, coalesce(list(id ORDER BY id) FILTER (lost AND id IS NOT NULL), []), []),
       violations = 0
FROM followed GROUP BY check_name
