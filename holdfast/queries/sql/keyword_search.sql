SELECT question_id, hit_rank, interaction_id, score, d.party_id, topic, summary, ai_sentiment_label,
       ai_key_quote, ai_competitor_mentioned
FROM keyword_ranking
JOIN summary_terms d USING (interaction_id)
LEFT JOIN call_enrichment USING (interaction_id)
WHERE hit_rank <= depth
