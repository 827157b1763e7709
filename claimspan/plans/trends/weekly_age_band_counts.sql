-- with: regular_claims
SELECT week_end_date, age_band, count(DISTINCT ssn_id) AS claimant_count,
       if(bool_and(total_pay IS NOT NULL), avg(total_pay), NULL) AS avg_total_pay
FROM regular_claims
WHERE age_band IS NOT NULL
GROUP BY ALL
