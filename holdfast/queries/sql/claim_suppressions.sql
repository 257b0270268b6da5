SELECT DISTINCT party_id, action_type, rule_id
FROM (
    SELECT party_id, unnest([
        if(claim_status IN ('OPEN', 'REOPENED'), 'S01', NULL),
        if(
            claim_status = 'OPEN' AND fault_indicator = 'AT_FAULT'
            AND reserve_amount - paid_amount > paid_amount, 'S02', NULL
        ),
        if(claim_status = 'DENIED' AND DATE '2026-10-04' - report_date <= 90, 'S03', NULL)
    ]) AS rule_id
    FROM claims SEMI JOIN curated_customers USING (party_id)
) JOIN rule_scopes USING (rule_id)
