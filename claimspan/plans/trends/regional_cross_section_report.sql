-- with: regular_claims
SELECT if(grouping(educ_recode) = 1, 'region', 'education') AS level, region, week_end_date,
       educ_recode, count(DISTINCT ssn_id) AS claimant_count,
       if(bool_and(total_pay IS NOT NULL), avg(total_pay), NULL) AS avg_total_pay
FROM regular_claims
WHERE region IS NOT NULL
GROUP BY region, week_end_date, ROLLUP (educ_recode)
