SELECT sig_rate_shock, sig_disputed_claims, sig_negative_sentiment, sig_payment_distress,
       count(*) AS customers, avg(churn_risk_score) AS avg_risk
FROM churn_signals JOIN churn_scores USING (party_id) WHERE churn_risk_score > 0
GROUP BY ALL
ORDER BY round(avg_risk, 13) DESC, 1 DESC, 2 DESC, 3 DESC, 4 DESC
LIMIT 10
