SELECT party_id,
       (row_number() OVER (
           PARTITION BY party_id ORDER BY event_ts DESC, related_id, category, event_type
       ))::INT AS event_no,
       event_ts, event_type, category,
       coalesce(replace(replace(t.description, ' [RATE SHOCK]', ''), ' [RISK PAGE]', ''), '')
           AS description,
       related_id, coalesce(contains(t.description, '[RATE SHOCK]'), false) AS rate_shock,
       coalesce(contains(t.description, '[RISK PAGE]'), false) AS risk_page
FROM customer_timeline t
QUALIFY event_no <= 30
