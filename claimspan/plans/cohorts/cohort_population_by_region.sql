-- with: new_claims
SELECT region, cohort, count(DISTINCT ssn_id) AS people, count(*) AS row_count
FROM new_claims
GROUP BY region, cohort
