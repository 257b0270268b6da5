SELECT *, supervisor_threshold IS NOT NULL AS needs_supervisor
FROM (
    VALUES
    ('RETENTION_LOYALTY_CREDIT', 'Retention Loyalty Credit', 'RETENTION', 'EMAIL', 0.08, 3, NULL),
    ('SUPERVISOR_RATE_REVIEW', 'Supervisor Rate Review', 'RETENTION', 'PHONE', 0.12, 2,
     'Any change to a renewal price'),
    ('STALLED_CLAIM_ESCALATION', 'Stalled Claim Escalation', 'SERVICE', 'SYSTEM', 0.06, 1, NULL),
    ('HONOUR_CALLBACK', 'Honour Outstanding Callback', 'SERVICE', 'PHONE', 0.03, 1, NULL),
    ('HOME_BUNDLE_CROSS_SELL', 'Home Bundle Cross-Sell', 'CROSS_SELL', 'EMAIL', 0.15, 7, NULL),
    ('BILLING_MANDATE_REPAIR', 'Billing Mandate Repair', 'SERVICE', 'PHONE', 0.04, 2, NULL),
    ('PROACTIVE_WINBACK', 'Proactive Win-Back Outreach', 'RETENTION', 'PHONE', 0.10, 5,
     'Any counter-offer to a customer who may leave')
) entries (action_type, action_name, category, channel, share, sla_days, supervisor_threshold)
