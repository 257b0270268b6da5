WITH costs (action_type, cost) AS (
    VALUES ('RETENTION_LOYALTY_CREDIT', 500), ('SUPERVISOR_RATE_REVIEW', 200),
           ('STALLED_CLAIM_ESCALATION', 100), ('HONOUR_CALLBACK', 50),
           ('HOME_BUNDLE_CROSS_SELL', 300), ('BILLING_MANDATE_REPAIR', 75),
           ('PROACTIVE_WINBACK', 400)
), taken AS (
    SELECT * FROM action_log JOIN costs USING (action_type)
), assigned AS (
    SELECT log_id, premium_amount
    FROM policies JOIN taken USING (party_id)
    WHERE status = 'CANCELLED' AND cancellation_date - executed_at::DATE BETWEEN 1 AND 30
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY executed_at DESC, log_id DESC) = 1
), lost AS (
    SELECT log_id, count(*) AS cancelled, sum(premium_amount) AS premium
    FROM assigned GROUP BY log_id
)
SELECT action_type, date_trunc('month', executed_at)::DATE AS action_month, count(*) AS actions,
       count(DISTINCT party_id) AS parties, count(*) FILTER (outcome = 'ACCEPTED') AS accepted,
       count(*) FILTER (outcome = 'DECLINED') AS declined,
       count(*) FILTER (outcome = 'FAILED') AS failed, sum(cost)::DECIMAL(22, 2) AS total_cost,
       coalesce(sum(cancelled), 0)::BIGINT AS policies_lost,
       coalesce(sum(premium), 0)::DECIMAL(22, 2) AS premium_lost
FROM taken LEFT JOIN lost USING (log_id)
GROUP BY ALL
