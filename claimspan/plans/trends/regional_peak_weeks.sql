-- with: state_peak
SELECT region, week_end_date AS peak_week, count(DISTINCT ssn_id) AS peak_count,
       (FROM state_peak) AS state_peak_week,
       (week_end_date - (FROM state_peak))::INT AS days_after_state
FROM regular_claims
WHERE region IS NOT NULL
GROUP BY region, week_end_date
QUALIFY row_number() OVER (PARTITION BY region ORDER BY peak_count DESC, week_end_date) = 1
