-- with: regular_claims
SELECT week_end_date
FROM regular_claims
GROUP BY week_end_date
ORDER BY count(DISTINCT ssn_id) DESC, week_end_date
LIMIT 1
