SELECT party_id, count(*) AS quote_count, min(quoted_premium) AS min_quoted_premium
FROM premium_quotes GROUP BY party_id HAVING party_id IS NOT NULL
