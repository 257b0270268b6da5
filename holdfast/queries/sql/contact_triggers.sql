-- Each party and contact rule that fires for it, with the rows behind it.
WITH aged AS (
    SELECT *, TIMESTAMP '2026-10-04 12:00:00' - interaction_date AS ago FROM interactions
), met AS (
    SELECT party_id, interaction_date, unnest([
        if(topic = 'CANCELLATION_REQUEST' AND ago <= INTERVAL 14 DAY, 'S05', NULL),
        if(
            sentiment = 'NEGATIVE' AND resolution IN ('ESCALATED', 'UNRESOLVED')
            AND ago <= INTERVAL 7 DAY, 'S09', NULL
        ),
        if(direction = 'OUTBOUND' AND ago <= INTERVAL 14 DAY, 'S11', NULL),
        if(topic = 'DO_NOT_CONTACT', 'S12', NULL)
    ]) AS rule_id
    FROM aged
)
SELECT party_id, rule_id, count(*) AS trigger_rows, max(interaction_date) AS last_trigger_at
FROM met
WHERE rule_id IN ('S11', 'S12')
   OR rule_id IN ('S05', 'S09') AND party_id IN (SELECT party_id FROM curated_customers)
GROUP BY party_id, rule_id
HAVING rule_id <> 'S11' OR trigger_rows >= 3
