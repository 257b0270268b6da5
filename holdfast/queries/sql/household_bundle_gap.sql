WITH in_force AS (
    SELECT * FROM policies WHERE status IN ('ACTIVE', 'PENDING_RENEWAL')
), held AS (
    SELECT household_id, list_sort(list_distinct(list(line_of_business))) AS lobs_held,
           count(DISTINCT party_id) AS member_count, sum(premium_amount) AS premium
    FROM curated_customers LEFT JOIN in_force USING (party_id) GROUP BY household_id
)
SELECT household_id, lobs_held, len(lobs_held) AS lob_count, member_count,
       ('AUTO' IN lobs_held)::INT AS has_auto, ('HOME' IN lobs_held)::INT AS has_home,
       ('UMBRELLA' IN lobs_held)::INT AS has_umbrella, ('RENTERS' IN lobs_held)::INT AS has_renters,
       premium::DECIMAL(22, 2) AS household_premium, has_auto > has_home AS gap_needs_home,
       has_home > has_auto AS gap_needs_auto,
       lob_count > 1 AND has_umbrella = 0 AS gap_needs_umbrella,
       ['HOME', 'AUTO', 'UMBRELLA'][
           list_position([gap_needs_home, gap_needs_auto, gap_needs_umbrella], true)
       ] AS primary_cross_sell_lob
FROM held
