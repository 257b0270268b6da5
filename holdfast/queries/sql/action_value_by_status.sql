SELECT action_name, status, count(*) AS action_rows, sum(expected_value)::DECIMAL(32, 2) AS total_ev
FROM next_best_actions GROUP BY ALL
