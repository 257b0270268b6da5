SELECT DISTINCT * FROM interactions WHERE channel = 'PHONE' AND transcript_text IS NOT NULL
