WITH replaced AS (
    SELECT field[1] AS party_id FROM loadable_lines WHERE target_table = 'parties'
), arriving AS (
    SELECT interaction_id, party_id, regexp_extract_all(lower(summary), '[\p{L}\p{N}]+') AS terms
    FROM staged_interactions
    QUALIFY line_id = max(line_id) OVER (PARTITION BY interaction_id)
), versions AS (
    SELECT false AS is_after, interaction_id, party_id, terms FROM summary_terms
    UNION ALL
    SELECT true, interaction_id, party_id, terms
    FROM summary_terms ANTI JOIN replaced USING (party_id)
    UNION ALL
    SELECT true, interaction_id, party_id, terms FROM arriving SEMI JOIN replaced USING (party_id)
), postings AS (
    SELECT is_after, interaction_id, party_id, term, count(*) AS occurrences
    FROM (SELECT *, unnest(terms) AS term FROM versions) GROUP BY ALL
), compared AS (
    SELECT interaction_id, party_id, term, occurrences, bool_or(NOT is_after) AS was_there,
           bool_or(is_after) AS is_there
    FROM postings GROUP BY ALL
)
SELECT term, count(*) FILTER (is_there) AS doc_count,
       coalesce(sum(occurrences) FILTER (is_there), 0)::BIGINT AS occurrences,
       count(*) FILTER (NOT is_there) AS postings_removed,
       count(*) FILTER (NOT was_there) AS postings_added
FROM compared GROUP BY term
