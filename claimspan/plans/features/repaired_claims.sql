-- The two cohorts' rows, with the earliest entry week of each person and cohort.
-- with: new_claims
SELECT *, min(byr_start_week) OVER (PARTITION BY ssn_id, cohort) AS repaired_start_week,
       week_end_date - repaired_start_week AS days_since_entry,
       trunc(days_since_entry / 7)::INT + 1 AS repaired_week_number
FROM new_claims
WHERE cohort <> 'other'
