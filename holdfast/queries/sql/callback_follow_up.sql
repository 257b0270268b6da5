WITH promises AS (
    SELECT interaction_id, party_id, interaction_date AS promised_at,
           (
               SELECT min(o.interaction_date) FROM interactions o
               WHERE o.party_id = c.party_id AND o.channel = 'PHONE' AND o.direction = 'OUTBOUND'
                 AND o.interaction_date > c.interaction_date
                 AND o.interaction_date <= TIMESTAMP '2026-10-04 12:00:00'
           ) AS called_back_at
    FROM answered_calls c JOIN call_enrichment USING (interaction_id, party_id)
    WHERE ai_promised_callback AND interaction_date IS NOT NULL
)
SELECT *, CASE
    WHEN called_back_at IS NULL THEN 'OUTSTANDING'
    WHEN called_back_at > promised_at + INTERVAL 1 DAY THEN 'LATE'
    ELSE 'KEPT'
END AS outcome
FROM promises
