SELECT question_id, hit_rank, interaction_id, party_id, similarity
FROM semantic_ranking WHERE hit_rank <= depth
