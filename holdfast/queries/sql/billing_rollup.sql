SELECT party_id, count(*) FILTER (payment_distress_flag) AS distressed_bills,
       distressed_bills > 0 AS has_payment_distress, max(days_past_due) AS max_days_past_due,
       sum(amount_due)::DECIMAL(22, 2) AS total_billed,
       sum(amount_paid)::DECIMAL(22, 2) AS total_billing_paid
FROM curated_billing GROUP BY party_id
