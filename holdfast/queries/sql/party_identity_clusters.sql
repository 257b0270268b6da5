WITH RECURSIVE records AS (
    SELECT party_id, date_of_birth, nullif(lower(trim(email, ' ')), '') AS email,
           nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone
    FROM parties
), pairs AS (
    SELECT a.party_id AS one, b.party_id AS other
    FROM records a JOIN records b USING (date_of_birth)
    WHERE a.email = b.email OR a.phone = b.phone
), reachable (party_id, via) AS (
    SELECT party_id, party_id FROM parties
    UNION
    SELECT party_id, other FROM reachable JOIN pairs ON via = one
), people AS (
    SELECT party_id, min(via) AS person_id FROM reachable GROUP BY party_id
)
SELECT party_id, person_id, count(*) OVER person AS record_count,
       count(DISTINCT household_id) OVER person AS household_count
FROM people JOIN parties USING (party_id)
WINDOW person AS (PARTITION BY person_id)
