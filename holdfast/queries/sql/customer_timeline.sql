WITH titled AS (
    SELECT *, line_of_business || ' policy ' || policy_id AS title FROM curated_policies
)
SELECT party_id, effective_date::TIMESTAMP AS event_ts, 'POLICY_BOUND' AS event_type,
       'POLICY' AS category, title || ' bound, premium ' || premium_amount AS description,
       policy_id AS related_id
FROM titled
UNION ALL
SELECT party_id, expiration_date, 'RENEWAL_DUE', 'POLICY',
       title || ' renewal due' || if(rate_shock_flag, ' [RATE SHOCK]', ''), policy_id
FROM titled WHERE status IN ('ACTIVE', 'PENDING_RENEWAL')
UNION ALL
SELECT party_id, cancellation_date, 'POLICY_CANCELLED', 'POLICY', title || ' cancelled', policy_id
FROM titled WHERE cancellation_date IS NOT NULL
UNION ALL
SELECT party_id, report_date, 'CLAIM_FILED', 'CLAIM',
       format(
           '{} claim {} filed{}', claim_type, claim_id,
           if(fault_indicator = 'NOT_AT_FAULT', ' (not at fault)', '')
       ),
       claim_id
FROM claims
UNION ALL
SELECT party_id, due_date, if(payment_distress_flag, 'PAYMENT_MISSED', 'PAYMENT_DUE'), 'BILLING',
       format('Payment {}: {}{}', billing_id, amount_due::VARCHAR, coalesce(remark, '')), billing_id
FROM curated_billing LEFT JOIN (
    VALUES ('PAID', ' (paid)'), ('PAST_DUE', ' (PAST DUE)'), ('COLLECTIONS', ' (COLLECTIONS)')
) remarks (billing_status, remark) USING (billing_status)
UNION ALL
SELECT party_id, interaction_date, format('{}_{}', channel, coalesce(topic, 'OTHER')),
       'INTERACTION', coalesce(summary, format('{} interaction: {}', channel, topic)),
       interaction_id
FROM interactions
UNION ALL
SELECT party_id, interaction_date, 'WEB_' || topic, 'DIGITAL',
       summary || if(risk_page_flag, ' [RISK PAGE]', ''), interaction_id
FROM curated_web_sessions
UNION ALL
SELECT party_id, quote_date, 'QUOTE_' || quote_status, 'QUOTE',
       format(
           '{} quote {}: {} via {}', line_of_business, quote_id, quoted_premium::VARCHAR, source
       ),
       quote_id
FROM premium_quotes WHERE party_id IS NOT NULL
