SELECT party_id, action_type, action_name, category, channel, expected_value, urgency, nba_score,
       needs_supervisor, sla_days, reason_codes, evidence_ref, rank_for_customer
FROM next_best_actions WHERE status = 'RECOMMENDED'
QUALIFY rank_for_customer = min(rank_for_customer) OVER (PARTITION BY party_id, action_type)
