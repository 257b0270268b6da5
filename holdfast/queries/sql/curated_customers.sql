SELECT p.*, h.address AS household_address, h.state AS household_state,
       h.postal_code AS household_postal_code, h.member_count AS household_member_count,
       round((DATE '2026-10-04' - p.created_at::DATE) / 365.25, 1)::DECIMAL(6, 1) AS tenure_years,
       (2026 - year(p.date_of_birth))::INT AS age
FROM parties p JOIN households h USING (household_id)
