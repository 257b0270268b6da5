-- Every call that each question may see, ranked by cosine.
WITH calls AS (
    SELECT interaction_id, party_id, summary_vector::DOUBLE[] AS vector FROM answered_calls
    WHERE len(vector) = 16 AND len([x FOR x IN vector IF isfinite(x)]) = 16
      AND len([x FOR x IN vector IF x <> 0]) > 0
), asked AS (
    SELECT question_id, party_id AS about, question_vector::DOUBLE[] AS wanted FROM agent_questions
    WHERE len(wanted) = 16 AND len([x FOR x IN wanted IF isfinite(x)]) = 16
      AND len([x FOR x IN wanted IF x <> 0]) > 0
)
SELECT question_id, if(about IS NULL, 8, 5) AS depth, interaction_id, party_id,
       list_cosine_similarity(wanted, vector) AS similarity,
       (row_number() OVER (
           PARTITION BY question_id ORDER BY round(similarity, 6) DESC, interaction_id
       ))::INT AS hit_rank
FROM asked JOIN calls ON coalesce(about, party_id) = party_id
