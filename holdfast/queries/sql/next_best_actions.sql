SELECT party_id, action_type, a.action_name, a.category, a.channel,
       if(rule_id IS NULL, 'RECOMMENDED', 'SUPPRESSED') AS status, propensity, premium_at_risk,
       expected_value, urgency, nba_score, nearest_renewal_days, a.needs_supervisor,
       supervisor_threshold, a.sla_days, reason_text, reason_codes, evidence_ref,
       rule_id AS suppression_rule_id, rule_name AS suppression_rule_name,
       reason AS suppression_reason,
       row_number() OVER (
           PARTITION BY party_id
           ORDER BY status, propensity * share * premium_at_risk DESC, action_type, evidence_ref,
                    rule_id
       ) AS rank_for_customer
FROM action_scores a
JOIN action_catalog USING (action_type)
LEFT JOIN suppression_list USING (party_id, action_type)
