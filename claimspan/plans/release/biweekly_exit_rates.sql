-- with: new_claims
SELECT naics_maj_code_rv, ((week_number + 1) // 2)::INT AS period_number,
       if(period_number = 1, cohort_start_pop, count(DISTINCT ssn_id)) AS claimant_count,
       cohort_start_pop, cohort_start_pop - claimant_count AS total_exits,
       total_exits / cohort_start_pop AS exit_pct
FROM (
    SELECT *, count(DISTINCT ssn_id) OVER (PARTITION BY naics_maj_code_rv) AS cohort_start_pop
    FROM new_claims
    WHERE cohort = 'cohort1' AND classified
)
WHERE week_number >= 1
GROUP BY naics_maj_code_rv, period_number, cohort_start_pop
HAVING claimant_count >= 10 AND (total_exits = 0 OR total_exits >= 10)
