-- The means are doubles here. Rounding off their last digits makes the comparisons exact.
SELECT party_id, coalesce(COLUMNS('^sig_.*'), 0)::DECIMAL(5, 4) AS '\0'
FROM (
    SELECT party_id, round(recent_30d_sentiment, 12) AS mood,
           0.5 * ((mood < 0.30)::INT + (mood < 0.45)::INT) AS sig_negative_sentiment,
           (round(prior_30d_sentiment - recent_30d_sentiment, 12) > 0.10)::INT
               AS sig_declining_trajectory,
           ai_churn_language_score AS sig_churn_language,
           ai_competitor_mention_score AS sig_competitor_mention,
           0.5 * least(coalesce(recent_cancel_pages, 0), 2) AS sig_cancellation_pages,
           has_rate_shock::INT AS sig_rate_shock,
           greatest(has_unresolved_claim::INT, 0.8 * has_denied_claim::INT) AS sig_disputed_claims,
           has_payment_distress::INT AS sig_payment_distress,
           (coalesce(lob_count, 0) < 2)::INT AS sig_mono_line
    FROM customer_activity
)
