SELECT * EXCLUDE (distressed),
       if(distressed, DATE '2026-10-04' - due_date, 0)::INT AS days_past_due,
       distressed AS payment_distress_flag
FROM (SELECT *, billing_status IN ('PAST_DUE', 'COLLECTIONS') AS distressed FROM billing)
