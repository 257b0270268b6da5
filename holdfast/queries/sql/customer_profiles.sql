SELECT party_id, format('{} {}  ({})', first_name, last_name, party_id) AS label, churn_risk_score,
       if(churn_risk_score >= 0.5, 'RED', if(churn_risk_score >= 0.3, 'AMBER', 'GREEN'))
           AS risk_band,
       if(open_claims > 0, ['OPEN_CLAIM'], [])
       || if(sig_competitor_mention > 0, ['COMPETITOR_SHOPPING'], [])
       || if(sig_churn_language > 0, ['CHURN_LANGUAGE'], [])
       || if(sig_rate_shock > 0, ['RATE_SHOCK'], [])
       || if(recent_cancel_pages > 0, ['CANCELLATION_BROWSING'], []) AS badges,
       nearest_renewal_days, coalesce(nearest_renewal_days <= 45, false) AS renewal_alert
FROM customer_360
