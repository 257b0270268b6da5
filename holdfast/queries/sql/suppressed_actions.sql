SELECT party_id, action_type, action_name, expected_value, min(best) AS rank_for_customer,
       sum(copies)::BIGINT AS blocked_rows, list(id ORDER BY id) AS rule_ids,
       list(name ORDER BY id) AS rule_names
FROM (
    SELECT party_id, action_type, action_name, expected_value, suppression_rule_id AS id,
           suppression_rule_name AS name, min(rank_for_customer) AS best, count(*) AS copies
    FROM next_best_actions WHERE status = 'SUPPRESSED' GROUP BY ALL
)
GROUP BY ALL
