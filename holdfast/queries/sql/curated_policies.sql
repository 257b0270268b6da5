SELECT p.*, (expiration_date - DATE '2026-10-04')::INT AS days_to_renewal,
       EXISTS (
           SELECT 1 FROM premium_quotes q
           WHERE p.status = 'PENDING_RENEWAL' AND q.party_id = p.party_id
             AND q.line_of_business = p.line_of_business
             AND 100 * q.quoted_premium < 85 * p.premium_amount
       ) AS rate_shock_flag
FROM policies p
