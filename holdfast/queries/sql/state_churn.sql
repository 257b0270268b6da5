SELECT state, customers, avg_churn_risk, total_gwp FROM state_premium_at_risk ORDER BY risk_rank
