-- with: repaired_claims
SELECT ssn_id, cohort, repaired_start_week AS byr_start_week, count(*) AS stay_weeks,
       (count(*) >= 13)::INT AS label
FROM repaired_claims
WHERE days_since_entry < 91
GROUP BY ssn_id, cohort, repaired_start_week
