SELECT party_id, first_name || ' ' || last_name AS customer_name, nearest_renewal_days,
       churn_risk_score, total_premium,
       round(churn_risk_score * total_premium, 2)::DECIMAL(22, 2) AS expected_loss,
       len(churn_reason_codes)::INT AS num_signals, primary_cross_sell_lob,
       row_number() OVER (ORDER BY expected_loss DESC, party_id) AS rank_expected_loss,
       row_number() OVER (ORDER BY churn_risk_score DESC, party_id) AS rank_churn_risk
FROM customer_360 JOIN household_bundle_gap USING (household_id)
WHERE nearest_renewal_days BETWEEN 0 AND 45 AND churn_risk_score > 0
