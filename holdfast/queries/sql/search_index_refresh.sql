SELECT term, count(DISTINCT interaction_id) AS doc_count, count(*) AS occurrences
FROM (SELECT interaction_id, unnest(terms) AS term FROM summary_terms)
GROUP BY term
