SELECT party_id, count(*) AS web_sessions,
       count(*) FILTER (recent AND risk_page_flag) AS recent_risk_pages,
       count(*) FILTER (recent AND topic = 'CANCELLATION_PAGE') AS recent_cancel_pages
FROM (
    SELECT *, interaction_date + INTERVAL 30 DAY >= TIMESTAMP '2026-10-04 12:00:00' AS recent
    FROM curated_web_sessions
)
GROUP BY party_id
