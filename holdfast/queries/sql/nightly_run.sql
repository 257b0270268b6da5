SELECT *, len(failed_checks) AS total_failures,
       if(total_failures = 0, 'SUCCESS', 'GUARDRAIL_FAILURE') AS status
FROM (
    SELECT new_transcripts, parse_failures, status AS enrichment_status,
           (SELECT count(*) FROM customer_360) AS customers,
           (SELECT count(*) - count(suppression_rule_id) FROM next_best_actions)
               AS recommended_rows,
           (SELECT count(suppression_rule_id) FROM next_best_actions) AS suppressed_rows,
           ARRAY(SELECT check_name FROM guardrail_report WHERE NOT passed ORDER BY 1)
               AS failed_checks
    FROM enrichment_refresh WHERE run_no = 2
)
