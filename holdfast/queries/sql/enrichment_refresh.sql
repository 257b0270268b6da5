WITH first_seen AS (
    SELECT parse_success, if(interaction_date < TIMESTAMP '2026-09-27', 1, 2) AS run
    FROM call_enrichment JOIN answered_calls USING (interaction_id)
)
SELECT run_no, (SELECT count(*) FROM first_seen WHERE run = run_no) AS new_transcripts,
       (SELECT count(*) FROM first_seen WHERE run = run_no AND NOT parse_success) AS parse_failures,
       if(run_no IN (SELECT run FROM first_seen WHERE NOT parse_success), 'WARNING', 'OK')
           AS status,
       (SELECT count(*) FROM first_seen WHERE run <= run_no) AS stored_rows
FROM (VALUES (1), (2), (3)) runs (run_no)
