SELECT count(DISTINCT party_id) AS customers_with_actions,
       coalesce(sum(expected_value) FILTER (status = 'RECOMMENDED'), 0)::DECIMAL(32, 2)
           AS recommended_ev,
       coalesce(sum(expected_value) FILTER (status = 'SUPPRESSED'), 0)::DECIMAL(32, 2)
           AS suppressed_ev
FROM next_best_actions
