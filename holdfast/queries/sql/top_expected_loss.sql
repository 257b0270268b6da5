SELECT party_id, first_name, last_name, churn_risk_score, total_premium,
       round(churn_risk_score * total_premium, 2)::DECIMAL(22, 2) AS expected_loss
FROM customer_360 WHERE churn_risk_score > 0.3
QUALIFY row_number() OVER (ORDER BY expected_loss DESC, party_id) <= 10
