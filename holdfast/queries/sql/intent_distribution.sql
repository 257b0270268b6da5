SELECT ai_primary_intent AS intent, count(*) AS calls,
       row_number() OVER (ORDER BY count(*) DESC, ai_primary_intent) AS intent_rank
FROM call_enrichment WHERE parse_success GROUP BY ai_primary_intent
