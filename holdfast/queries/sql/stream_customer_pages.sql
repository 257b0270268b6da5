SELECT party_id, c.churn_risk_score, rank_expected_loss, rank_churn_risk,
       coalesce(parsed_calls, 0) AS parsed_calls, last_call_id, last_call_score,
       coalesce(waiting_calls, 0) AS waiting_calls, coalesce(event_ids, []) AS event_ids,
       coalesce(recommended, []) AS recommended, coalesce(suppressed, []) AS suppressed
FROM customer_360 c
LEFT JOIN retention_worklist USING (party_id)
LEFT JOIN (
    SELECT party_id, count(*) AS parsed_calls, last(interaction_id ORDER BY call_no) AS last_call_id,
           last(ai_sentiment_score ORDER BY call_no) AS last_call_score
    FROM sentiment_trajectory GROUP BY party_id
) USING (party_id)
LEFT JOIN (
    SELECT party_id, count(*) AS waiting_calls FROM pending_transcripts GROUP BY party_id
) USING (party_id)
LEFT JOIN (
    SELECT party_id, list(related_id ORDER BY event_no) AS event_ids
    FROM recent_timeline GROUP BY party_id
) USING (party_id)
LEFT JOIN (
    SELECT party_id, list(action_type ORDER BY rank_for_customer) AS recommended
    FROM recommended_actions GROUP BY party_id
) USING (party_id)
LEFT JOIN (
    SELECT party_id, list(action_type ORDER BY rank_for_customer) AS suppressed
    FROM suppressed_actions GROUP BY party_id
) USING (party_id)
