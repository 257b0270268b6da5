SELECT *,
       if(channel NOT IN ('PHONE', 'EMAIL', 'CHAT', 'WEB', 'AGENT_NOTE'), ['BAD_CHANNEL'], [])
       || if(sentiment_score < 0 OR sentiment_score > 1, ['BAD_SENTIMENT'], []) AS issues
FROM (
    SELECT interaction_id, min(party_id) AS party_id,
           nullif(upper(trim(min(channel), ' ')), '') AS channel,
           min(interaction_date) AS interaction_date, min(sentiment_score) AS sentiment_score,
           count(*) AS deliveries
    FROM interactions GROUP BY interaction_id
)
