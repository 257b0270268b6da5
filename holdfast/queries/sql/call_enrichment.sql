WITH bodies AS (
    SELECT *, if(contains(raw_response, '```json'), '```json', '```') AS fence,
           if(
               contains(raw_response, fence),
               regexp_extract(raw_response, '(?s)' || fence || '(.*?)```', 1),
               raw_response
           ) AS body
    FROM answered_calls
), parsed AS (
    SELECT *, try_cast(body AS JSON) AS value,
           if(list_unique(json_keys(value)) = len(json_keys(value)), value, NULL) AS reply,
           MAP {'true': true, 'false': false} AS truth
    FROM bodies
)
SELECT interaction_id, party_id, raw_response, reply IS NOT NULL AS parse_success,
       try_cast(reply ->> 'sentiment_score' AS DECIMAL(5, 4)) AS ai_sentiment_score,
       reply ->> 'sentiment_label' AS ai_sentiment_label,
       reply ->> 'primary_intent' AS ai_primary_intent,
       truth[reply ->> 'churn_signal'] AS ai_churn_signal,
       truth[reply ->> 'complaint_flag'] AS ai_complaint_flag,
       nullif(reply ->> 'competitor_mentioned', 'null') AS ai_competitor_mentioned,
       nullif(reply ->> 'life_event', 'null') AS ai_life_event,
       truth[reply ->> 'promised_callback'] AS ai_promised_callback,
       truth[reply ->> 'resolved_on_call'] AS ai_resolved_on_call,
       reply ->> 'summary' AS ai_summary,
       reply ->> 'key_quote' AS ai_key_quote
FROM parsed
