-- Every match of every question, ranked by BM25.
WITH counts AS (
    SELECT *, count(*) AS tf
    FROM (
        SELECT interaction_id, party_id, len(terms) AS size, unnest(terms) AS term
        FROM summary_terms
    )
    GROUP BY ALL
), asked AS (
    SELECT DISTINCT question_id, party_id AS about,
           unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}]+')) AS term
    FROM agent_questions
)
SELECT question_id, if(about IS NULL, 8, 5) AS depth, interaction_id,
       sum(
           ln(1 + ((SELECT count(*) FROM summary_terms) - doc_count + 0.5) / (doc_count + 0.5))
           * 2.2 * tf
           / (tf + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(terms)) FROM summary_terms)))
       ) AS score,
       (row_number() OVER (
           PARTITION BY question_id ORDER BY round(score, 6) DESC, interaction_id
       ))::INT AS hit_rank
FROM asked JOIN counts USING (term) JOIN search_index_refresh USING (term)
WHERE about IS NULL OR about = party_id
GROUP BY question_id, about, interaction_id
