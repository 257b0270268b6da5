SELECT party_id, rank_for_customer, action_type, status, propensity, premium_at_risk,
       expected_value, nba_score, reason_codes, evidence_ref, suppression_rule_id
FROM next_best_actions
