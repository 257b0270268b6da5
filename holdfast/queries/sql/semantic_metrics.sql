SELECT state, category, status, count(*) AS action_rows,
       sum(expected_value)::DECIMAL(32, 2) AS total_ev, avg(urgency) AS avg_urgency,
       count(DISTINCT party_id) AS customers,
       (sum(total_premium) FILTER (is_first))::DECIMAL(32, 2) AS total_premium,
       avg(churn_risk_score) FILTER (is_first) AS avg_churn_risk
FROM (
    SELECT *, row_number() OVER (PARTITION BY party_id, category, status) = 1 AS is_first
    FROM next_best_actions JOIN customer_360 USING (party_id) WHERE policy_count > 0
)
GROUP BY ALL
