SELECT interaction_id, party_id, interaction_date, raw_response, summary_vector
FROM transcribed_calls JOIN model_replies USING (interaction_id)
QUALIFY reply_id = min(reply_id) OVER (PARTITION BY interaction_id)
