SELECT party_id, count(*) AS total_claims,
       count(*) FILTER (claim_status IN ('OPEN', 'REOPENED')) AS open_claims,
       bool_or(unresolved_flag) AS has_unresolved_claim,
       bool_or(claim_status IS NOT DISTINCT FROM 'DENIED') AS has_denied_claim,
       max(days_open) AS max_claim_days_open, sum(reserve_amount)::DECIMAL(22, 2) AS total_reserves,
       sum(paid_amount)::DECIMAL(22, 2) AS total_claim_paid
FROM curated_claims GROUP BY party_id
