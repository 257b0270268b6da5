SELECT interaction_id, party_id, interaction_date, duration_seconds, topic, summary,
       topic IN ('CANCELLATION_PAGE', 'RATE_COMPARISON') AS risk_page_flag
FROM interactions WHERE channel = 'WEB'
