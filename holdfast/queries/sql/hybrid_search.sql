WITH fused AS (
    SELECT question_id, depth, interaction_id, k.hit_rank AS keyword_rank,
           s.hit_rank AS semantic_rank,
           coalesce(1 / (60 + k.hit_rank), 0) + coalesce(1 / (60 + s.hit_rank), 0) AS fused_score
    FROM (SELECT * FROM keyword_ranking WHERE hit_rank <= 50) k
    FULL JOIN (SELECT * FROM semantic_ranking WHERE hit_rank <= 50) s
    USING (question_id, depth, interaction_id)
)
SELECT question_id,
       (row_number() OVER (
           PARTITION BY question_id ORDER BY round(fused_score, 9) DESC, interaction_id
       ))::INT AS hit_rank,
       interaction_id, keyword_rank, semantic_rank, fused_score
FROM fused
QUALIFY hit_rank <= depth
