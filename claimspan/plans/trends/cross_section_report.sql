-- with: regular_claims
SELECT level, week_end_date, industry AS naics_maj_code_rv,
       count(DISTINCT ssn_id) AS claimant_count,
       if(bool_and(total_pay IS NOT NULL), avg(total_pay), NULL) AS avg_total_pay
FROM (
    SELECT 'state' AS level, NULL AS industry, * FROM regular_claims
    UNION ALL
    SELECT 'industry', naics_maj_code_rv, * FROM regular_claims WHERE classified
)
GROUP BY level, week_end_date, industry
