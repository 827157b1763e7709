-- with: regular_claims
SELECT week_end_date, naics_code, count(DISTINCT ssn_id) AS claimant_count
FROM regular_claims
GROUP BY week_end_date, naics_code
HAVING claimant_count >= 10
