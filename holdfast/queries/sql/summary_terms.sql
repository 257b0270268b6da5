-- Each searchable interaction with the list of its terms.
SELECT DISTINCT interaction_id, party_id, topic, summary,
       regexp_extract_all(lower(summary), '[\p{L}\p{N}]+') AS terms
FROM interactions WHERE summary IS NOT NULL
