SELECT h.household_id, coalesce(h.member_count, count(p.party_id)) AS member_count,
       count(p.party_id) AS linked_parties, h.member_count IS NULL AS count_derived,
       coalesce(h.member_count <> count(p.party_id), false) AS count_mismatch
FROM households h LEFT JOIN parties p USING (household_id)
GROUP BY h.household_id, h.member_count
