WITH fired (party_id, rule_id) AS (
    SELECT party_id, 'S04' FROM billing WHERE billing_status = 'COLLECTIONS'
    UNION SELECT party_id, 'S07' FROM curated_customers WHERE age < 18
    UNION SELECT party_id, 'S10' FROM curated_policies
          WHERE rate_shock_flag AND days_to_renewal BETWEEN -30 AND 45
)
SELECT party_id, action_type, rule_id, NULL::TIMESTAMP AS expires_at
FROM fired JOIN rule_scopes USING (rule_id) SEMI JOIN curated_customers USING (party_id)
UNION ALL
SELECT party_id, action_type, 'S08', executed_at + INTERVAL 30 DAY AS expires_at
FROM action_log WHERE expires_at >= TIMESTAMP '2026-10-04 12:00:00'
