WITH payments AS (
    SELECT party_id, payment_method,
           lag(payment_method) OVER (PARTITION BY party_id, policy_id ORDER BY due_date, billing_id)
               AS method_before
    FROM billing WHERE due_date IS NOT NULL AND payment_method IS NOT NULL
)
SELECT party_id, coalesce(tenure_years < 2, false) AS low_tenure,
       coalesce(household_member_count = 1, false) AS single_member,
       party_id IN (
           SELECT party_id FROM claims WHERE report_date >= DATE '2025-10-04'
           GROUP BY party_id HAVING count(*) >= 2
       ) AS frequent_claims,
       coalesce(recent_negative_calls >= 2, false) AS repeated_negative_calls,
       party_id IN (
           SELECT party_id FROM interactions
           WHERE channel = 'PHONE' AND interaction_date >= TIMESTAMP '2026-09-04 12:00:00'
           GROUP BY party_id HAVING count(*) >= 3
       ) AS frequent_calls,
       party_id IN (
           SELECT party_id FROM interactions
           WHERE channel = 'PHONE' AND topic = 'CANCELLATION_REQUEST'
       ) AS cancellation_call,
       party_id IN (
           SELECT party_id FROM payments WHERE method_before = 'ACH' AND payment_method = 'CHECK'
       ) AS payment_downgrade,
       party_id IN (
           SELECT party_id FROM policies JOIN premium_quotes USING (party_id, line_of_business)
           WHERE status IN ('ACTIVE', 'PENDING_RENEWAL')
       ) AS price_shopping
FROM curated_customers LEFT JOIN call_sentiment_rollup USING (party_id)
