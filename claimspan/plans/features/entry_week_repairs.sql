-- with: repaired_claims
SELECT ssn_id, week_end_date, cohort, byr_start_week, repaired_start_week, week_number,
       repaired_week_number
FROM repaired_claims
WHERE byr_start_week > repaired_start_week
