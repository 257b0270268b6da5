WITH blocks AS (
    SELECT * FROM claim_suppressions
    UNION ALL BY NAME SELECT * FROM contact_suppressions
    UNION ALL BY NAME SELECT * FROM account_suppressions
), rules (rule_id, rule_name, reason) AS (
    VALUES
    ('S01', 'Open-claim freeze', 'Nothing is sold while a claim awaits our decision.'),
    ('S02', 'Litigation hold', 'A claim may end in court, so all contact goes through counsel.'),
    ('S03', 'Recent denial cooling-off',
     'We turned down a claim too recently to offer more cover.'),
    ('S04', 'Collections status', 'No offers are made while a debt is being collected.'),
    ('S05', 'Cancellation in progress', 'The customer has just asked to cancel.'),
    ('S07', 'Minor party', 'Offers go to adults only.'),
    ('S08', 'Duplicate action cooldown', 'This action was taken less than a month ago.'),
    ('S09', 'Negative-sentiment active conversation',
     'A grievance from the past week is still open.'),
    ('S10', 'Premium-shock grace period',
     'A renewal around now is priced well above a quote that the customer holds.'),
    ('S11', 'Excessive contact frequency',
     'We have reached out at least three times in two weeks.'),
    ('S12', 'Do-not-contact flag', 'The party asked not to hear from us.')
)
SELECT party_id, action_type, rule_id, rule_name, reason,
       TIMESTAMP '2026-10-04 12:00:00' AS suppressed_at, expires_at
FROM blocks JOIN rules USING (rule_id)
