-- with: cohort_exit_report
SELECT * EXCLUDE (level), cohort_start_pop - claimant_count AS total_exits
FROM cohort_exit_report
WHERE level = 'industry' AND claimant_count >= 10 AND cohort_start_pop >= 10
  AND (total_exits = 0 OR total_exits >= 10)
