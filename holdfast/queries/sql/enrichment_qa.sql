SELECT count(*) AS total, count(*) FILTER (parse_success) AS parsed,
       count(*) FILTER (ai_churn_signal) AS churn_signals,
       count(*) FILTER (ai_complaint_flag) AS complaints,
       count(nullif(ai_competitor_mentioned, '')) AS competitor_mentions,
       count(*) FILTER (ai_resolved_on_call) AS resolved_on_call
FROM call_enrichment
