-- with: new_claims
WITH rates AS (
    SELECT grouping(classified) = 1 AS overall, classified, naics_maj_code_rv,
           count(DISTINCT ssn_id) AS cohort_start_pop,
           1 - count(DISTINCT ssn_id) FILTER (week_number = 13) / cohort_start_pop AS exit_pct_13,
           1 - count(DISTINCT ssn_id) FILTER (week_number = 26) / cohort_start_pop AS exit_pct_26
    FROM new_claims
    WHERE cohort = 'cohort1'
    GROUP BY GROUPING SETS ((), (classified, naics_maj_code_rv))
)
SELECT naics_maj_code_rv, cohort_start_pop, exit_pct_13, exit_pct_26,
       exit_pct_13 - (SELECT exit_pct_13 FROM rates WHERE overall) AS gap_13,
       exit_pct_26 - (SELECT exit_pct_26 FROM rates WHERE overall) AS gap_26
FROM rates
WHERE classified
