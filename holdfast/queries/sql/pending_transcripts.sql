-- Without the prompt, which is free text.
SELECT interaction_id, party_id, transcript_text
FROM transcribed_calls ANTI JOIN model_replies USING (interaction_id)
