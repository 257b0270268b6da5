WITH checked AS (
    SELECT *, CASE
        WHEN status IS NULL THEN 'NOT_FOUND'
        WHEN status = 'SUPPRESSED' THEN status
        WHEN row_number() OVER (PARTITION BY party_id, action_type ORDER BY request_id) > 1
            THEN 'DUPLICATE'
    END AS error
    FROM (SELECT DISTINCT * FROM action_requests)
    LEFT JOIN (SELECT DISTINCT party_id, action_type, action_name, status FROM next_best_actions)
    USING (party_id, action_type)
)
SELECT request_id, party_id, action_type, executed_by, error IS NULL AS success, error, action_name,
       if(success, sha256(concat_ws('/', request_id, party_id, action_type)), NULL) AS log_id
FROM checked
