SELECT party_id, rank_for_customer, first_name, last_name, churn_risk_score, action_name, status,
       expected_value, reason_text
FROM next_best_actions JOIN customer_360 USING (party_id)
