SELECT party_id, count(*) AS policy_count, count(DISTINCT line_of_business) AS lob_count,
       list_sort(list_distinct(list(line_of_business))) AS lobs_held,
       sum(premium_amount)::DECIMAL(22, 2) AS total_premium,
       min(days_to_renewal) AS nearest_renewal_days, bool_or(rate_shock_flag) AS has_rate_shock
FROM curated_policies WHERE status IN ('ACTIVE', 'PENDING_RENEWAL') GROUP BY party_id
