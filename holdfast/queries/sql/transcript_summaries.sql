SELECT DISTINCT interaction_id, length(transcript_text)::INT AS transcript_chars,
       if(
           transcript_chars <= 150,
           transcript_text,
           regexp_extract(transcript_text[:150], '(?s)^(.*) ', 1)
           || if(contains(transcript_text[:150], ' '), '', transcript_text[:150]) || '...'
       ) AS preview
FROM interactions WHERE transcript_text IS NOT NULL
