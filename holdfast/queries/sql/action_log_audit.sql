WITH history AS (
    SELECT log_id, party_id, action_type, executed_at,
           (SELECT max(e.executed_at) FROM action_log e
            WHERE e.party_id = a.party_id AND e.action_type = a.action_type
              AND (e.executed_at < a.executed_at
                   OR e.executed_at = a.executed_at AND e.log_id < a.log_id)) AS previous_at,
           (SELECT max(e.executed_at) FROM action_log e
            WHERE e.party_id = a.party_id AND e.action_type = '*'
              AND (e.executed_at < a.executed_at
                   OR e.executed_at = a.executed_at AND e.log_id < a.log_id)) AS held_at
    FROM action_log a WHERE action_type <> '*'
), counted AS (
    SELECT h.*,
           count(*) FILTER (direction = 'OUTBOUND'
                            AND interaction_date >= executed_at - INTERVAL 14 DAY) AS outbound,
           count(*) FILTER (topic = 'CANCELLATION_REQUEST'
                            AND interaction_date >= executed_at - INTERVAL 14 DAY) AS cancellations,
           count(*) FILTER (sentiment = 'NEGATIVE' AND resolution IN ('ESCALATED', 'UNRESOLVED')
                            AND interaction_date >= executed_at - INTERVAL 7 DAY) AS grievances,
           count(*) FILTER (topic = 'DO_NOT_CONTACT') AS opt_outs
    FROM history h
    LEFT JOIN interactions i ON i.party_id = h.party_id AND interaction_date < executed_at
    GROUP BY ALL
), scopes AS (
    SELECT action_type, list(rule_id) AS rules FROM rule_scopes GROUP BY action_type
)
SELECT log_id, party_id, action_type, executed_at, previous_at,
       if(executed_at IS NULL, NULL, outbound) AS outbound_contacts,
       if(executed_at IS NULL, NULL, [
           id FOR id IN [
               if(cancellations > 0, 'S05', ''),
               if(greatest(previous_at, held_at) >= executed_at - INTERVAL 30 DAY, 'S08', ''),
               if(grievances > 0, 'S09', ''),
               if(outbound >= 3, 'S11', ''),
               if(opt_outs > 0, 'S12', '')
           ] IF id = 'S08' OR list_contains(rules, id)
       ]) AS breached_rules
FROM counted LEFT JOIN scopes USING (action_type)
