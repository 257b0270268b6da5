-- The mean is rounded in whole numbers, because dividing decimals would give a double.
SELECT count(*) AS customers,
       (
           0.001 * ((sum(10000 * churn_risk_score)::BIGINT // count(churn_risk_score) + 5) // 10)
       )::DECIMAL(4, 3) AS avg_churn_risk,
       count(*) FILTER (churn_risk_score >= 0.5) AS high_risk,
       count(nullif(open_claims, 0)) AS with_open_claim,
       count(*) FILTER ('RATE_SHOCK' IN churn_reason_codes) AS with_rate_shock,
       count(*) FILTER ('COMPETITOR_MENTION' IN churn_reason_codes) AS mentioned_competitor,
       count(*) FILTER ('CHURN_LANGUAGE' IN churn_reason_codes) AS used_churn_language,
       count(*) FILTER ('NEGATIVE_SENTIMENT' IN churn_reason_codes) AS negative_sentiment,
       count(*) FILTER ('PAYMENT_DISTRESS' IN churn_reason_codes) AS payment_distress,
       count(*) FILTER ('MONO_LINE_HOUSEHOLD' IN churn_reason_codes) AS mono_line,
       round(sum(total_premium))::DECIMAL(30, 0) AS total_premium,
       round(sum(churn_risk_score * total_premium))::DECIMAL(30, 0) AS premium_at_risk
FROM customer_360
