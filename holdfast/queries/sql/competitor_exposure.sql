SELECT competitor, sum(mentions)::BIGINT AS calls, count(*) AS customers,
       sum(total_premium)::DECIMAL(32, 2) AS total_premium,
       sum(churn_risk_score * total_premium)::DOUBLE AS expected_loss
FROM (
    SELECT party_id, lower(trim(ai_competitor_mentioned, ' ')) AS competitor, count(*) AS mentions
    FROM call_enrichment GROUP BY ALL
) JOIN customer_360 USING (party_id)
WHERE competitor <> '' GROUP BY competitor
