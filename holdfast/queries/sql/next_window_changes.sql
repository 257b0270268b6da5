SELECT party_id, holds_until, window_name
FROM (
  SELECT party_id, interaction_date + INTERVAL 30 DAY AS holds_until, 'RECENT' AS window_name
  FROM interactions
  WHERE channel = 'PHONE' OR channel = 'WEB' AND topic IN ('CANCELLATION_PAGE', 'RATE_COMPARISON')
  UNION ALL SELECT party_id, interaction_date + INTERVAL 60 DAY, 'PRIOR'
  FROM interactions WHERE channel = 'PHONE'
  UNION ALL SELECT party_id, interaction_date + INTERVAL 14 DAY, 'S05'
  FROM interactions WHERE topic = 'CANCELLATION_REQUEST'
  UNION ALL SELECT party_id, interaction_date + INTERVAL 7 DAY, 'S09'
  FROM interactions WHERE sentiment = 'NEGATIVE' AND resolution IN ('ESCALATED', 'UNRESOLVED')
  UNION ALL SELECT party_id, interaction_date + INTERVAL 14 DAY, 'S11'
  FROM interactions WHERE direction = 'OUTBOUND'
  UNION ALL SELECT party_id, executed_at + INTERVAL 30 DAY, 'S08' FROM action_log
)
WHERE holds_until >= TIMESTAMP '2026-10-04 12:00:00'
QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY holds_until, window_name) = 1
