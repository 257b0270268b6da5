SELECT party_id, first_name, last_name, c.churn_risk_score, c.total_premium,
       c.nearest_renewal_days, churn_reason_codes
FROM customer_360 c JOIN retention_worklist USING (party_id)
WHERE rank_churn_risk <= 20 AND c.churn_risk_score > 0.3
