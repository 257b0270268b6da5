SELECT party_id, avg(sentiment_score) FILTER (period = 'recent') AS recent_30d_sentiment,
       avg(sentiment_score) FILTER (period = 'prior') AS prior_30d_sentiment,
       count(*) FILTER (period = 'recent' AND sentiment = 'NEGATIVE') AS recent_negative_calls,
       count(*) AS total_calls
FROM (
    SELECT *, CASE
        WHEN interaction_date + INTERVAL 30 DAY >= TIMESTAMP '2026-10-04 12:00:00' THEN 'recent'
        WHEN interaction_date + INTERVAL 60 DAY >= TIMESTAMP '2026-10-04 12:00:00' THEN 'prior'
    END AS period
    FROM interactions WHERE channel = 'PHONE'
)
GROUP BY party_id
