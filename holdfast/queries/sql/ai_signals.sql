SELECT party_id, bool_or(ai_churn_signal)::DECIMAL(5, 4) AS ai_churn_language_score,
       (count(nullif(ai_competitor_mentioned, '')) > 0)::DECIMAL(5, 4)
           AS ai_competitor_mention_score
FROM call_enrichment WHERE parse_success GROUP BY party_id
