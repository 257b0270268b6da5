SELECT party_id, action_type, status AS status_before, request_id IS NOT NULL AS executed,
       if(executed, 'SUPPRESSED', status) AS status_after,
       if(executed, TIMESTAMP '2026-11-03 12:00:00', latest) AS cooldown_until
FROM (SELECT DISTINCT party_id, action_type, status FROM next_best_actions)
LEFT JOIN (SELECT * FROM action_execution WHERE success) USING (party_id, action_type)
LEFT JOIN (
    SELECT party_id, action_type, max(expires_at) AS latest FROM suppression_list GROUP BY ALL
) USING (party_id, action_type)
