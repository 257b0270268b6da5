SELECT count(*) AS total_policyholders, avg(churn_risk_score) AS avg_churn_risk,
       sum(total_premium)::DECIMAL(32, 2) AS total_gwp
FROM customer_360 SEMI JOIN policy_rollup USING (party_id)
