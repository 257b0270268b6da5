SELECT state, count(*) AS customers, avg(churn_risk_score) AS avg_churn_risk,
       sum(total_premium)::DECIMAL(32, 2) AS total_gwp,
       sum(churn_risk_score * total_premium)::DOUBLE AS expected_gwp_loss,
       row_number() OVER (ORDER BY expected_gwp_loss DESC, state) AS loss_rank,
       row_number() OVER (ORDER BY round(avg_churn_risk, 13) DESC, state) AS risk_rank
FROM customer_360 SEMI JOIN policy_rollup USING (party_id)
GROUP BY state
