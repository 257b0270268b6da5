-- The mean is rounded in whole numbers, because dividing decimals would give a double.
SELECT rule_id AS suppression_rule_id, rule_name AS suppression_rule_name,
       count(*) AS actions_blocked, count(DISTINCT party_id) AS customers_affected,
       sum(expected_value)::DECIMAL(32, 2) AS expected_value_forgone,
       (0.0001 * ((sum(20000 * propensity)::BIGINT // count(propensity) + 1) // 2))::DECIMAL(5, 4)
           AS avg_churn_risk_blocked
FROM action_scores JOIN suppression_list USING (party_id, action_type)
GROUP BY ALL
