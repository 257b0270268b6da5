WITH valued AS (
    SELECT *, propensity * share * premium_at_risk AS value,
           coalesce(nearest_renewal_days, 46) AS renewal, coalesce(max_claim_days_open, 0) AS waited
    FROM action_candidates JOIN action_catalog USING (action_type)
)
SELECT party_id, action_type, evidence_ref, action_name, category, channel, needs_supervisor,
       sla_days, propensity, premium_at_risk, nearest_renewal_days, reason_codes, reason_text,
       round(value, 2)::DECIMAL(22, 2) AS expected_value,
       (
           1 - 0.2 * (renewal > 14)::INT - 0.2 * (renewal > 30)::INT - 0.3 * (renewal > 45)::INT
           + 0.15 * (waited > 30)::INT + 0.15 * (waited > 60)::INT
       )::DECIMAL(3, 2) AS urgency,
       round(value * urgency, 2)::DECIMAL(22, 2) AS nba_score
FROM valued
