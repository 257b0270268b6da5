SELECT party_id, first_name, last_name, date_of_birth, email, phone, state, household_id,
       household_member_count, tenure_years, age,
       ifnull(policy_count, 0) AS policy_count, ifnull(lob_count, 0) AS lob_count, lobs_held,
       ifnull(total_premium, 0) AS total_premium, nearest_renewal_days,
       ifnull(total_claims, 0) AS total_claims, ifnull(open_claims, 0) AS open_claims,
       max_claim_days_open, ifnull(distressed_bills, 0) AS distressed_bills, max_days_past_due,
       ifnull(web_sessions, 0) AS web_sessions, ifnull(recent_risk_pages, 0) AS recent_risk_pages,
       ifnull(recent_cancel_pages, 0) AS recent_cancel_pages, recent_30d_sentiment,
       prior_30d_sentiment, ifnull(recent_negative_calls, 0) AS recent_negative_calls,
       ifnull(total_calls, 0) AS total_calls, ifnull(quote_count, 0) AS quote_count,
       churn_signals.* EXCLUDE (party_id), churn_scores.* EXCLUDE (party_id)
FROM customer_activity JOIN churn_signals USING (party_id) JOIN churn_scores USING (party_id)
