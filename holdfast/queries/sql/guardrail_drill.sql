SELECT check_name, count(party_id) AS violations, count(DISTINCT party_id) AS customers,
       violations = 0 AS passed
FROM (
    VALUES ('g1_open_claim_cross_sell'), ('g2_litigation_hold'), ('g3_missing_reason_codes'),
           ('g4_missing_reason_text'), ('g5_collections_cross_sell')
) checks (check_name)
LEFT JOIN guardrail_violations USING (check_name)
GROUP BY check_name
