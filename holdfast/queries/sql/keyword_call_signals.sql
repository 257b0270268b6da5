-- Without the key quote, which may be any piece of the transcript.
WITH split AS (
    SELECT *, regexp_extract_all(lower(transcript_text), '[\p{L}\p{N}]+') AS said
    FROM transcribed_calls
), counted AS (
    SELECT *,
           len([w FOR w IN said IF w IN ('thanks', 'great', 'helpful', 'pleased', 'glad')])
           - len([w FOR w IN said IF w IN ('upset', 'awful', 'angry', 'terrible', 'unacceptable')])
               AS balance
    FROM split
)
SELECT interaction_id, party_id,
       greatest(0, least(1, 0.5 + 0.2 * balance))::DECIMAL(5, 4) AS sentiment_score,
       ['NEGATIVE', 'NEUTRAL', 'POSITIVE'][2 + sign(balance)] AS sentiment_label,
       [w FOR w IN ['cancel', 'renewal', 'damage', 'instalment', 'cover'] IF w IN said][1]
           AS primary_intent,
       list_has_any(said, ['cancel', 'switch', 'leaving']) AS churn_signal,
       list_has_any(said, ['complaint', 'unacceptable']) AS complaint_flag,
       [
           w FOR w IN ['brindlewick', 'tolvane', 'quorrel', 'vexmoor', 'halbrisk', 'zéphrane']
           IF w IN said
       ][1] AS competitor_mentioned,
       [w FOR w IN ['wedding', 'baby', 'moving', 'retirement'] IF w IN said][1] AS life_event,
       contains(concat(' ', array_to_string(said, ' '), ' '), ' call you back ')
           AS promised_callback,
       list_contains(said, 'settled') AS resolved_on_call
FROM counted
