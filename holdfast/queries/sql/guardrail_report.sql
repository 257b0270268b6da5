SELECT check_name, count(*) FILTER (recommended) AS violations,
       count(*) FILTER (recommended) = 0 AS passed
FROM guardrail_drill LEFT JOIN guardrail_violations USING (check_name)
GROUP BY check_name
