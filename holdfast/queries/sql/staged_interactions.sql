SELECT line_id, field[1] AS interaction_id, field[2] AS party_id, field[3] AS channel,
       field[4] AS direction, try_cast(field[5] AS TIMESTAMP) AS interaction_date,
       try_cast(field[6] AS BIGINT) AS duration_seconds, field[7] AS topic,
       field[8] AS transcript_text, field[9] AS summary, field[10] AS sentiment,
       try_cast(field[11] AS DECIMAL(5, 4)) AS sentiment_score, field[12] AS resolution,
       field[13] AS related_policy_id, field[14] AS related_claim_id
FROM loadable_lines WHERE target_table = 'interactions'
