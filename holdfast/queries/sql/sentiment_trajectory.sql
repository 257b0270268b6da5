SELECT party_id,
       row_number() OVER (PARTITION BY party_id ORDER BY interaction_date, interaction_id)
           AS call_no,
       interaction_id, interaction_date, ai_sentiment_score, ai_sentiment_label, ai_summary,
       ai_key_quote, ai_competitor_mentioned
FROM call_enrichment JOIN answered_calls USING (interaction_id, party_id)
WHERE parse_success
